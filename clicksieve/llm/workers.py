"""Distribute this library's code and small broadcast values to Python workers on the executors."""

import io
import threading
import uuid
import zipfile
from pathlib import Path
from typing import TypeVar

from pyspark import Broadcast
from pyspark.sql import SparkSession

import clicksieve
from clicksieve.sources.files import write_bytes
from clicksieve.sources.workspace import output_folder

Value = TypeVar("Value")

_ARCHIVE = f"clicksieve-{uuid.uuid4().hex}.zip"
_SHIP_LOCK = threading.Lock()


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in tasks, whether or not the executors have it installed."""
    sc = spark.sparkContext
    package_dir = Path(clicksieve.__file__).parent
    # If imported from an archive, the library was already sent to the executors via --py-files.
    if not package_dir.is_dir():
        return
    # Spark rejects a second file with the same name, so stop concurrent threads adding it twice.
    with _SHIP_LOCK:
        if not any(name.endswith(_ARCHIVE) for name in sc.listFiles):
            path = f"{output_folder(spark, None, 'library')}/{_ARCHIVE}"
            sc.addPyFile(write_bytes(spark, path, _zip_package(package_dir)))


def broadcast_with_library(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a value of bounded size and ship the library code that tasks need to use it."""
    ship_library(spark)
    return spark.sparkContext.broadcast(value)
