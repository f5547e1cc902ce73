"""Small-file I/O and directory listing utilities for any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and host, so it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List sorted entry names, excluding hidden and marker files; empty for a missing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """Fingerprint a path by file count, size and modification time; None if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    # Object stores have no directory modification time, so use that of the _SUCCESS marker.
    if status.isDirectory() and is_complete(spark, path):
        status = fs.getFileStatus(_get_fs_and_path(spark, f"{path}/_SUCCESS")[1])
    mtime = status.getModificationTime() if status.isFile() else None
    return (
        f"{summary.getFileCount()} files, {summary.getLength()} bytes, written {mtime}"
    )


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set a file's modification time, if the file system supports it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Create or overwrite a small file and return its fully qualified path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    return qualify_path(spark, path)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create or overwrite a small JSON file, serializing dates and times as strings."""
    write_bytes(spark, path, json.dumps(value, indent=2, default=str).encode())


def publish_json(spark: SparkSession, path: str, value: Any) -> bool:
    """Create a JSON file atomically. Return False if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    write_json(spark, temp_path, value)
    if fs.exists(hadoop_path):
        return False
    return fs.rename(_get_fs_and_path(spark, temp_path)[1], hadoop_path)


class TemporaryFolder:
    """Context manager that creates a uniquely named directory and deletes it on exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self._path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self._path)

    def __enter__(self) -> str:
        self._file_system.mkdirs(self._location)
        return self._path

    def __exit__(self, *_: object) -> None:
        self._file_system.delete(self._location, True)
