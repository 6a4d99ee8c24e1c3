"""Read and write web archives (``.warc.gz``) on executors, splitting large ones across tasks.

Files are streamed, so a task holds one record at a time regardless of file size. I/O goes through
pyarrow file systems, so a folder may be local, mounted, on HDFS or in an object store.
"""

import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.chunks import map_rows
from tillroll.llm.warc_format import (
    BLANK_LINE,
    GzipMember,
    pack_record,
    scan_members,
    unpack_record,
)
from tillroll.sources.folders import qualify_path
from tillroll.workspace import materialize

SUFFIX = ".warc.gz"
BUFFER_BYTES = 1 << 20
SPLIT_BYTES = 128 << 20
HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
# Characters other than letters and digits that need no percent-encoding in a URI.
URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"

INDEX_SCHEMA = "page_id long, record_id string, file string, offset long, length long"
RECORDS_SCHEMA = (
    "file string, offset long, length long, digest binary, readable boolean,"
    " record_id string, type string, url string, payload binary"
)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to a pyarrow file system and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    file_bytes: int = 1 << 30,
    level: int = 4,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as response records and return their index.

    The index contains each page's ``record_id`` and its record's ``file``, ``offset`` and
    ``length``. Each partition writes its own files, rolling over at about ``file_bytes``, so there
    is no shuffle. A file becomes visible only once complete, and a retried task rewrites the same
    files. ``folder`` should be new, as existing files are not cleaned up.

    Every row produces a record, including duplicates. Null HTML becomes an empty page, a null URL
    becomes ``about:blank``, and characters not allowed in a URI are percent-encoded. Empty input
    produces no files. Other columns are ignored.
    """
    output_dir = qualify_path(pages.sparkSession, folder, create=True)
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        file_system, root = resolve_filesystem(output_dir)
        for file_index, first_page in enumerate(rows):
            name = (
                f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}{SUFFIX}"
            )
            temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
            with file_system.open_output_stream(temp_path, None, BUFFER_BYTES) as file:
                for page in chain([first_page], rows):
                    offset = file.tell()
                    record_id, record = _build_response_record(
                        page, f"{name}@{offset}", date, level
                    )
                    file.write(record)
                    location = {"file": name, "offset": offset, "length": len(record)}
                    yield {
                        "page_id": page["page_id"],
                        "record_id": record_id,
                        **location,
                    }
                    if file.tell() >= file_bytes:
                        break
            file_system.move(temp_path, f"{root}/{name}")

    sorted_pages = pages.select(
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html"),
        F.coalesce(F.col("url").cast("binary"), F.lit(b"about:blank")).alias("url"),
        F.col("page_id").cast("long"),
    ).sortWithinPartitions("page_id", "url", "html")
    return materialize(map_rows(sorted_pages, write_partition, INDEX_SCHEMA))


def _build_response_record(
    page: dict, location: str, date: str, level: int
) -> tuple[str, bytes]:
    """Build a page's response record and return its id and compressed bytes."""
    url = quote(page["url"], safe=URI_SAFE_CHARS)
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{url} {date} {location}").urn
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(page['html']).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    block = HTTP_HEADER_TEMPLATE % len(page["html"]) + BLANK_LINE + page["html"]
    return record_id, pack_record(fields, block, level)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List non-empty archives under ``folder`` with ``path``, ``length`` and relative ``file``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    paths = (
        reader.option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
        .select("path", "length")
    )
    return paths.withColumn(
        "file", F.substr("path", F.lit(len(qualify_path(spark, folder)) + 2))
    )


def read_warc(
    spark: SparkSession,
    folder: str,
    with_payload: bool = True,
    piece_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the archives under ``folder``, returning one row per record or corrupt byte range.

    Every row has ``file``, ``offset``, ``length``, the ``digest`` of its raw bytes and a
    ``readable`` flag. Readable rows also have ``record_id``, ``type``, ``url`` and, if
    ``with_payload`` is set, ``payload``: the content block with any HTTP header stripped.

    Files are distributed to tasks in splits of ``piece_bytes``, which does not affect the result.
    """

    def read_splits(splits: Iterator[dict]) -> Iterator[dict]:
        for split in splits:
            file_system, path = resolve_filesystem(split["path"])
            with io.BufferedReader(
                file_system.open_input_file(path), BUFFER_BYTES
            ) as file:
                for member in scan_members(
                    file, split["start"], split["start"] + piece_bytes
                ):
                    yield {
                        "file": split["file"],
                        **_member_to_row(member, with_payload),
                    }

    return map_rows(
        _distribute_splits(list_archives(spark, folder), piece_bytes),
        read_splits,
        RECORDS_SCHEMA,
    )


def _distribute_splits(archives: DataFrame, piece_bytes: int) -> DataFrame:
    """Explode archives into splits with a ``start`` offset, balanced across partitions by hash."""
    total_bytes = archives.agg(F.sum("length")).first()[0] or 0
    shuffle_partitions = int(
        archives.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(piece_bytes))
    return archives.withColumn("start", F.explode(starts)).repartitionByRange(
        max(total_bytes // piece_bytes, shuffle_partitions), F.xxhash64("file", "start")
    )


def _member_to_row(member: GzipMember, with_payload: bool) -> dict:
    metadata = {
        "offset": member.offset,
        "length": member.length,
        "digest": member.digest,
    }
    if member.record is None:
        return {**metadata, "readable": False}
    fields, block = unpack_record(member.record)
    if fields.get("content-type", "").startswith("application/http"):
        block = block.partition(BLANK_LINE)[2]
    return {
        **metadata,
        "readable": True,
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "payload": block if with_payload else None,
    }
