"""Convert single-stream gzip WARC files into splittable files that support random access.

A file compressed as one stream can only be read sequentially, by a single task. Normalisation
decompresses it once, writes each record as a separate gzip member, and stores the member offsets in
a sidecar index. Many tasks can then read the file in parallel and fetch only the records they need.

Files are the unit of work. Spark identifies which pages are revisits and joins them to their
original responses on read.
"""

import gzip
import hashlib
import io
import json
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicksieve.functions.constants import literal_dataframe
from clicksieve.llm.batches import MEBIBYTE, slice_batches
from clicksieve.llm.expressions import text_or_empty
from clicksieve.llm.warc_records import (
    HTTP_MESSAGE,
    RECORD_END,
    CorruptArchiveError,
    Header,
    format_record,
    new_file,
    open_file,
    read_content,
    read_header,
    split_http,
)
from clicksieve.llm.workers import ship_library
from clicksieve.operators.joins import attach_lookup
from clicksieve.session import shuffle_partition_count
from clicksieve.sources.files import exists, qualify_path
from clicksieve.sources.workspace import checkpoint_rows

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1024 * MEBIBYTE
SPLIT_BYTES = 4 * MEBIBYTE

SIDECAR_SCHEMA = (
    "archive string, offset bigint, length bigint, record_type string, url string"
)

# The WARC profile URI for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_NORMALISED_SCHEMA = (
    "source string, archive string, sidecar string, records bigint, error string"
)
_RECORDS_SCHEMA = "archive string, offset bigint, fields map<string,string>, http_header binary, content binary"


def _record_id(page_id: int | None, digest: str) -> str:
    name = uuid.uuid4().hex if page_id is None else f"{page_id}/{digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"


def _format_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": f"{HTTP_MESSAGE}; msgtype=response",
    }
    http_header = _HTTP_HEADER % len(page["payload"])
    if not is_revisit:
        return format_record(fields, http_header + page["payload"])
    original_id = _record_id(page["refers_to"], page["digest"])
    fields |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": original_id}
    return format_record(fields, http_header)


def _with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``payload``, ``digest`` and ``refers_to``, the original page's ID for a revisit."""
    payload = text_or_empty("html").cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("digest", sha2("payload", 256))
    groups = pages.where(length("payload") >= min_bytes).groupBy("digest")
    groups = groups.agg(F.min("page_id").alias("first"), count("*").alias("pages"))
    duplicates = checkpoint_rows(groups.where(col("pages") > 1).drop("pages"))
    refers_to = when(~col("first").eqNullSafe(col("page_id")), col("first"))
    return attach_lookup(pages, duplicates, ["digest"]).withColumn(
        "refers_to", refers_to
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page to single-stream gzip files and return each file's ``path``.

    The payload is the UTF-8 encoded ``html``, or empty if that is null. Among pages with identical
    payloads of at least ``min_revisit_bytes``, the smallest ``page_id`` is the response and the
    rest are revisits. As in a crawl, a response holds a full HTTP message and a revisit only the
    header. Output rolls over to a new file once it reaches ``archive_bytes`` uncompressed.

    Duplicate rows are all written, with the same record type. A page with a null ID is never the
    target of a revisit. A null ``url`` becomes ``about:blank``, and spaces and control characters
    in URLs are percent-encoded. Empty input produces no files, and extra columns are ignored. Use
    only the returned paths: task retries may leave orphaned files in the output directory.
    """
    ship_library(pages.sparkSession)
    output_uri = qualify_path(pages.sparkSession, output_dir)
    date = f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = slice_batches(batches, "payload", SPLIT_BYTES)
        records = (
            _format_page_record(page, date)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for first_record in records:
            path = f"{output_uri}/pages-{uuid.uuid4().hex}.warc.gz"
            with (
                new_file(path) as file,
                gzip.GzipFile("", "wb", 1, file, mtime=0) as stream,
            ):
                for record in chain([first_record], records):
                    stream.write(record)
                    if stream.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"path": [path]})

    pages_with_revisits = _with_revisits(pages, min_revisit_bytes)
    return checkpoint_rows(
        pages_with_revisits.mapInArrow(write_partition, "path string")
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.gz`` file in a directory."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
    return reader.option("recursiveFileLookup", True).load(input_dir).select("path")


def _write_member(
    stream: BinaryIO, header: Header, archive: pa.NativeFile, level: int
) -> None:
    """Copy one record into a gzip member. The member is closed even if the record is truncated."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
    blocks = read_content(stream, header)
    first_block = header.raw + next(blocks, b"")
    try:
        for block in chain([first_block], blocks, [RECORD_END]):
            archive.write(compressor.compress(block))
    finally:
        archive.write(compressor.flush())


def _normalise_archive(source: str, output_uri: str, level: int) -> dict:
    stem = (
        source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc").lstrip("._")
    )
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    paths = {"archive": f"{output_uri}/{name}", "sidecar": f"{output_uri}/{name}.jsonl"}
    record_count, error = 0, None
    with (
        open_file(source) as file,
        gzip.GzipFile(fileobj=file, mode="rb") as stream,
        new_file(paths["sidecar"]) as sidecar,
        new_file(paths["archive"]) as archive,
    ):
        try:
            while header := read_header(stream):
                offset = archive.tell()
                _write_member(stream, header, archive, level)
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": archive.tell() - offset,
                    "record_type": header.fields.get("warc-type"),
                    "url": header.fields.get("warc-target-uri"),
                }
                sidecar.write(f"{json.dumps(entry)}\n".encode())
                record_count += 1
        except (CorruptArchiveError, gzip.BadGzipFile, EOFError, zlib.error) as exc:
            error = str(exc)
    return {"source": source, **paths, "records": record_count, "error": error}


def normalise_archives(
    archives: DataFrame, output_dir: str, level: int = 6
) -> DataFrame:
    """Rewrite the file at each ``path`` with one gzip member per record and a sidecar index.

    Returns one row per file with its ``source``, the new ``archive``, the JSON Lines ``sidecar``,
    the number of ``records`` and any ``error``. Records of every type are copied byte for byte, in
    order, from single- or multi-member files. For a corrupt file, records before the corruption are
    kept and the cause is reported in ``error``. Null and duplicate paths are dropped.

    Output names depend only on the source, and each archive is committed before its sidecar, so an
    interrupted run can safely be retried with the same output directory.
    """
    spark = archives.sparkSession
    ship_library(spark)
    output_uri = qualify_path(spark, output_dir)
    schema = to_arrow_schema(StructType.fromDDL(_NORMALISED_SCHEMA))

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            yield pa.RecordBatch.from_pylist(
                [_normalise_archive(source, output_uri, level)], schema
            )

    # An explicit partition count stops AQE from coalescing these few small rows into one task.
    sources = (
        archives.select("path")
        .dropna()
        .repartition(shuffle_partition_count(spark), "path")
        .distinct()
    )
    return checkpoint_rows(sources.mapInArrow(normalise_partition, _NORMALISED_SCHEMA))


def read_sidecars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's sidecar indexes, one row per record. Filter before ``read_records``."""
    if not exists(spark, input_dir):
        return literal_dataframe(spark, [], SIDECAR_SCHEMA)
    entries = (
        spark.read.schema(SIDECAR_SCHEMA)
        .option("pathGlobFilter", "*.jsonl")
        .json(input_dir)
    )
    return entries.withColumn(
        "archive", concat(lit(f"{qualify_path(spark, input_dir)}/"), "archive")
    )


def read_records(entries: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the record for each sidecar entry: ``archive``, ``offset``, ``fields``, ``content``.

    Field names are lowercased. For HTTP messages, ``content`` holds the raw body and
    ``http_header`` holds the header, which is null for other records. Each file is divided into
    splits of ``split_bytes`` that are read independently.
    """
    spark = entries.sparkSession
    ship_library(spark)
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_members(archive: str, members: list[dict]) -> Iterator[dict]:
        with open_file(archive) as file:
            for member in members:
                compressed = file.read_at(member["length"], member["offset"])
                stream = io.BytesIO(zlib.decompress(compressed, _GZIP_WINDOW))
                header = read_header(stream)
                http_header, content = split_http(
                    header, b"".join(read_content(stream, header))
                )
                parsed = {
                    "fields": header.fields,
                    "http_header": http_header,
                    "content": content,
                }
                yield {"archive": archive, **member, **parsed}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for archive, members in chain.from_iterable(
            zip(*batch.columns) for batch in batches
        ):
            for record in read_members(archive.as_py(), members.as_py()):
                buffer.append(record)
                buffered_bytes += record["length"] + len(record["content"])
                if buffered_bytes >= SPLIT_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    entries = entries.withColumn("split", floor(col("offset") / split_bytes))
    entries = entries.repartition(shuffle_partition_count(spark), "archive", "split")
    splits = entries.groupBy("archive", "split")
    splits = splits.agg(
        sort_array(collect_list(struct("offset", "length"))).alias("members")
    )
    return splits.select("archive", "members").mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )


def archived_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``
    for each response and revisit.

    Payload size and SHA-256 are computed from the bytes read. A revisit inherits both from its
    response, whose ``page_id`` is in ``refers_to``; all three are null if the response is missing.
    """
    fields = col("fields")
    payload = struct(
        length("content").cast("long").alias("payload_bytes"),
        sha2("content", 256).alias("payload_digest"),
    )
    pages = checkpoint_rows(
        records.select(
            fields["page-id"].try_cast("long").alias("page_id"),
            payload.alias("payload"),
            fields["warc-type"].alias("record_type"),
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    responses, revisits = (
        pages.where(col("record_type") == t) for t in ("response", "revisit")
    )
    originals = responses.select(
        "response", "payload", col("page_id").alias("refers_to")
    )
    # Checkpoint this side so that AQE can split skewed join partitions for heavily revisited pages.
    originals = checkpoint_rows(originals.dropDuplicates(["response"]))
    resolved_revisits = revisits.drop("payload").join(originals, "response", "left")
    all_pages = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return all_pages.select("page_id", "payload.*", "record_type", "refers_to")
