"""Serialisation and parsing of WARC 1.1 files with one gzip member per record."""

import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW_BITS = 31
READ_BUFFER_BYTES = 1 << 14
BLANK_LINE = b"\r\n\r\n"
# Maximum size of a stored (uncompressed) DEFLATE block within a gzip member.
MAX_STORED_BLOCK_BYTES = 65_535


class GzipMember(NamedTuple):
    """A file byte range with the SHA-256 of its raw bytes. ``record`` is None if unreadable."""

    offset: int
    length: int
    digest: bytes
    record: bytes | None


def pack_record(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialise and gzip a record, adding the block's length and digest to the header fields."""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    compressor = zlib.compressobj(level, wbits=GZIP_WINDOW_BITS)
    return (
        compressor.compress(header.encode() + BLANK_LINE + block + BLANK_LINE)
        + compressor.flush()
    )


def unpack_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its header fields, keyed by lowercase name, and its content block."""
    header, _, body = record.partition(BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body.removesuffix(
        BLANK_LINE
    )


def scan_members(
    file: BinaryIO, start: int = 0, end: int | None = None
) -> Iterator[GzipMember]:
    """Yield a file's gzip members. A corrupt range extends to the next readable record.

    The split ``start:end`` runs from its first record boundary to the first one at or after
    ``end``. Adjacent splits therefore yield each member exactly once, wherever the file is split.
    """
    size = file.seek(0, 2)
    end = size if end is None else min(end, size)
    first_boundary = _find_first_record_boundary(file, start, end) if start else 0
    if first_boundary < end:
        yield from _iter_members(
            file, first_boundary, _find_first_record_boundary(file, end, size)
        )


def _iter_members(file: BinaryIO, offset: int, end: int) -> Iterator[GzipMember]:
    while offset < end:
        member = _read_record_at(file, offset) or _read_corrupt_range_at(
            file, offset, end
        )
        yield member
        offset += member.length


def _find_first_record_boundary(file: BinaryIO, start: int, end: int) -> int:
    """Return the offset of the first top-level record in ``start:end``, or ``end`` if none."""
    offsets = (member.offset for member in _iter_members(file, start, end))
    return next(
        (offset for offset in offsets if _is_record_boundary(file, offset)), end
    )


def _is_record_boundary(file: BinaryIO, offset: int) -> bool:
    """Check whether consecutive records from ``offset`` reach EOF or exceed a stored block's size.

    One readable record is not enough: a payload may itself be an archive stored uncompressed, whose
    nested records would also parse.
    """
    target_offset = min(offset + MAX_STORED_BLOCK_BYTES + 1, file.seek(0, 2))
    while offset < target_offset and (member := _read_record_at(file, offset)):
        offset += member.length
    return offset >= target_offset


def _read_record_at(file: BinaryIO, offset: int) -> GzipMember | None:
    """Read the record at ``offset``; return None if it is truncated, corrupt or not WARC."""
    file.seek(offset)
    decompressor = zlib.decompressobj(GZIP_WINDOW_BITS)
    digest = hashlib.sha256()
    parts = []
    try:
        while not decompressor.eof and (compressed := file.read(READ_BUFFER_BYTES)):
            parts.append(decompressor.decompress(compressed))
            digest.update(compressed[: len(compressed) - len(decompressor.unused_data)])
    except zlib.error:
        return None
    record = b"".join(parts)
    if not decompressor.eof or not record.startswith(b"WARC/"):
        return None
    return GzipMember(
        offset,
        file.tell() - len(decompressor.unused_data) - offset,
        digest.digest(),
        record,
    )


def _read_corrupt_range_at(file: BinaryIO, offset: int, limit: int) -> GzipMember:
    """Read the corrupt range up to the next readable record, stopping once past ``limit``."""
    digest, end = hashlib.sha256(), offset
    while True:
        file.seek(end)
        buffer = file.read(READ_BUFFER_BYTES + len(GZIP_MAGIC))
        magic_index = buffer.find(GZIP_MAGIC, 1)
        skipped = buffer[: READ_BUFFER_BYTES if magic_index < 0 else magic_index]
        digest.update(skipped)
        end += len(skipped)
        if (
            not skipped
            or end >= limit
            or (magic_index > 0 and _read_record_at(file, end))
        ):
            return GzipMember(offset, end - offset, digest.digest(), None)
