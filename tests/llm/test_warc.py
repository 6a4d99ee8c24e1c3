"""Tests for lossless WARC round trips and for fixity audits on synthetically corrupted archives."""

import gzip
import io
import random
import shutil
from datetime import datetime, timezone
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text
from tests.made_up import create_df
from tillroll.llm import fixity, warc
from tillroll.llm.warc_format import pack_record, scan_members

NOW = datetime(2025, 1, 1, tzinfo=timezone.utc)
PAGES_SCHEMA = "page_id long, url string, html string, offset string"


def write(spark, rows: list[tuple], output_dir: Path, **options):
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(*row, "own") for row in rows]
    ).repartition(2)
    return warc.write_warc(pages_df, str(output_dir), NOW, **options)


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    """Return an archive directory, its stored hash tree, and each file's index rows by offset."""
    archive_dir = tmp_path_factory.mktemp("archive")
    rows = [
        (n, f"https://example.com/{n}", generate_text(n, 1_500)) for n in range(200)
    ]
    index_by_file = {}
    for row in (
        write(spark, rows, archive_dir, file_bytes=200_000)
        .orderBy("file", "offset")
        .collect()
    ):
        index_by_file.setdefault(row.file, []).append(row)
    tree = fixity.build_tree(
        spark, str(archive_dir), str(tmp_path_factory.mktemp("tree"))
    )
    return archive_dir, tree, list(index_by_file.values())


def corrupt_record(
    archive_dir: Path, record, offset: int, length: int, replacement: bytes = b""
) -> None:
    data = (archive_dir / record.file).read_bytes()
    start = record.offset + offset
    (archive_dir / record.file).write_bytes(
        data[:start] + replacement + data[start + length :]
    )


def audit_replica(spark, tree, replica_dir: Path):
    replica_tree = fixity.build_tree(spark, str(replica_dir), f"{replica_dir}-tree")
    return fixity.locate_corruption(tree, replica_tree).select(
        "file", "offset", "record_id", "finding"
    )


def finding(record, finding_type: str) -> tuple:
    return record.file, record.offset, record.record_id, finding_type


def test_edge_case_pages_round_trip(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n\r\n", generate_text(0, 200_000)]
    rows = [(n, "https://example.com/é \r\nA: b", text) for n, text in enumerate(texts)]
    rows += [(None, None, "twice")] * 2
    archive_dir = tmp_path / "a folder, 100%"
    index_df = write(spark, rows, archive_dir)
    records_df = warc.read_warc(spark, str(archive_dir)).join(
        index_df, ["record_id", "file", "offset", "length"]
    )
    encoded_url = "https://example.com/%C3%A9%20%0D%0AA:%20b"
    assert_rows_equal(
        records_df.select("page_id", "url", F.col("payload").cast("string")),
        [(n, encoded_url, text or "") for n, text in enumerate(texts)]
        + [(None, "about:blank", "twice")] * 2,
    )
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in archive_dir.iterdir()
    )


def test_write_is_idempotent(spark, tmp_path):
    snapshots = []
    for _ in range(2):
        write(spark, [(n, "u", generate_text(n, 9)) for n in range(20)], tmp_path)
        snapshots.append({file: file.read_bytes() for file in tmp_path.iterdir()})
    assert snapshots[0] == snapshots[1]


@settings(deadline=None, database=None)
@given(
    st.integers(0, 1_500),
    st.integers(0, 400),
    st.binary(max_size=20) | st.just(b"\x1f\x8b\x08" * 6_000),
)
def test_scan_covers_corrupted_file_and_recovers_intact_records(
    start, length, replacement
):
    records = [pack_record({}, generate_text(n, 30).encode(), 1) for n in range(6)]
    archive = b"".join(records)
    corrupted = archive[:start] + replacement + archive[start + length :]
    members = list(scan_members(io.BytesIO(corrupted)))
    assert sum(member.length for member in members) == len(corrupted)
    assert all(a.offset + a.length == b.offset for a, b in pairwise(members))
    readable = {corrupted[m.offset : m.offset + m.length] for m in members if m.record}
    assert readable >= {record for record in records if record in corrupted}


def make_nested_archive() -> bytes:
    """Build an archive of random-byte records plus two whose payload is a nested archive, stored as is."""
    rng = random.Random(0)
    random_records = b"".join(
        pack_record({}, rng.randbytes(9_000), 1) for _ in range(10)
    )
    small_records = b"".join(pack_record({}, b"inner %d" % n, 1) for n in range(5))
    return (
        random_records
        + pack_record({}, random_records, 0)
        + random_records
        + pack_record({}, small_records, 0)
    )


@settings(deadline=None, database=None)
@given(
    st.integers(3_000, 150_000),
    st.integers(0, 280_000),
    st.sampled_from([0, 1, 30_000, 10**6]),
    st.binary(max_size=20) | st.just(bytes(100_000)),
)
def test_split_scan_matches_full_scan_for_any_split_size(
    split_size, start, length, replacement
):
    archive = make_nested_archive()
    corrupted = archive[:start] + replacement + archive[start + length :]
    file = io.BytesIO(corrupted)
    splits = (
        scan_members(file, offset, offset + split_size)
        for offset in range(0, len(corrupted), split_size)
    )
    assert [member for split in splits for member in split] == list(scan_members(file))


def test_large_archive_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "large.warc.gz").write_bytes(make_nested_archive() * 10)
    records_df = warc.read_warc(spark, str(tmp_path), piece_bytes=200_000)
    assert_rows_equal(records_df, warc.read_warc(spark, str(tmp_path)))
    rows_per_task = [
        n for _, n in records_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 220
    assert max(rows_per_task) <= 44


def test_audit_locates_each_corruption_type(spark, original, tmp_path):
    archive_dir, tree, (zeroed, truncated, spliced, tampered, missing, *_) = original
    replica_dir = shutil.copytree(
        archive_dir, tmp_path / "copy", ignore=lambda *_: [missing[0].file]
    )
    unknown_record = pack_record({"WARC-Record-ID": "<urn:stranger>"}, b"other", 1)
    corrupt_record(replica_dir, zeroed[30], 100, 4, b"\0\0\0\0")
    corrupt_record(replica_dir, truncated[-2], 50, 10**6)
    corrupt_record(replica_dir, spliced[-3], 0, spliced[-3].length)
    corrupt_record(replica_dir, tampered[-1], 0, 10**6, unknown_record)
    (replica_dir / "new.warc.gz").write_bytes(unknown_record)
    assert_rows_equal(
        audit_replica(spark, tree, replica_dir),
        [
            *(finding(record, "corrupt") for record in (zeroed[30], truncated[-2])),
            *(
                finding(record, "missing")
                for record in (truncated[-1], spliced[-3], *missing)
            ),
            *(finding(record, "moved") for record in spliced[-2:]),
            finding(tampered[-1], "altered"),
            ("new.warc.gz", 0, "urn:stranger", "extra"),
        ],
    )


def test_audit_distinguishes_corruption_in_reference_copy(spark, original, tmp_path):
    archive_dir, _, file_indexes = original
    corrupted_dir = shutil.copytree(archive_dir, tmp_path / "copy")
    corrupt_record(corrupted_dir, file_indexes[0][0], 0, 1, b"?")
    findings_df = fixity.audit_replica(spark, str(corrupted_dir), str(archive_dir))
    expected = [finding(file_indexes[0][0], "expected_corrupt")]
    assert_rows_equal(
        findings_df.select("file", "offset", "record_id", "finding"), expected
    )


def test_audit_skips_subtrees_with_matching_digests(original):
    _, tree, _ = original
    masked_tree = tree.withColumn(
        "digest", F.when(F.col("level") == 0, F.col("digest"))
    )
    assert fixity.locate_corruption(tree, masked_tree).isEmpty()


def test_empty_input(spark, tmp_path):
    assert write(spark, [], tmp_path / "none").isEmpty()
    assert fixity.audit_replica(spark, f"{tmp_path}/none", f"{tmp_path}/none").isEmpty()
