"""Fixity audits of replicated web archives using Merkle trees.

A tree has a leaf for every record and every corrupt byte range, so it covers each stored byte.
The levels above the leaves are offset ranges, wider offset ranges, files, file name shards and the
root. A node's digest is the SHA-256 of its children's names and digests, in order. Nodes are keyed
by byte offset rather than record index, so a missing record changes only its ancestors.

Trees are plain tables. A stored tree lets a later audit compare an archive with its earlier state,
and two sites can compare replicas by exchanging trees instead of archives.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.warc import read_warc
from tillroll.operators.joins import with_match_flag, union_all
from tillroll.sources.tables import store_table
from tillroll.workspace import (
    ScratchTable,
    materialize_as_table,
    new_scratch_path,
    run_concurrently,
)

NUM_SHARDS = 1024
# Widths of the nested offset ranges, as powers of two: 16 MiB and 128 KiB.
RANGE_BITS = (24, 17)
FILE_LEVEL = 2
LEAF_LEVEL = FILE_LEVEL + len(RANGE_BITS) + 1


def _parent_address(address_col: str = "address") -> Column:
    return F.slice(address_col, 1, F.size(address_col) - 1)


def build_tree(spark: SparkSession, archive_folder: str, tree_path: str) -> DataFrame:
    """Scan a replica once and write its Merkle tree to ``tree_path``, partitioned by ``level``.

    Each node has an ``address`` (the path of names from the root at level 0) and a ``digest``.
    Leaves also carry ``record`` metadata. A replica without archives has no nodes.
    """
    shard = F.crc32(F.col("file").cast("binary")) % NUM_SHARDS
    range_ids = (F.shiftright("offset", bits) for bits in (*RANGE_BITS, 0))
    address = F.array(
        shard.cast("string"),
        "file",
        *(F.format_string("%016x", range_id) for range_id in range_ids),
    )
    records = read_warc(spark, archive_folder, with_payload=False).select(
        address.alias("address"),
        "digest",
        F.struct("file", "offset", "length", "readable", "record_id", "url").alias(
            "record"
        ),
    )
    child = F.struct(F.element_at("address", -1).alias("name"), "digest")
    digest = F.unhex(F.sha2(F.to_json(F.sort_array(F.collect_list(child))), 256)).alias(
        "digest"
    )
    with ScratchTable(records) as leaves:
        levels = [leaves]
        for _ in range(LEAF_LEVEL):
            parents = levels[-1].groupBy(_parent_address().alias("parent")).agg(digest)
            levels.append(parents.withColumnRenamed("parent", "address"))
        nodes = union_all(levels, fill_missing=True).withColumn(
            "level", F.size("address")
        )
        return store_table(nodes, tree_path, "level")


def find_differing_leaves(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Return the leaves that differ, with the ``expected`` and ``found`` digest and record.

    The roots are compared first; each lower level compares only the children of differing nodes.
    """
    differing = _diff_tree_level(expected, found, 0, None)
    for level in range(1, LEAF_LEVEL + 1):
        if differing.isEmpty():
            break
        parents = differing.select(F.col("address").alias("parent"))
        differing = _diff_tree_level(expected, found, level, parents)
    return differing


def _diff_tree_level(
    expected: DataFrame, found: DataFrame, level: int, parents: DataFrame | None
) -> DataFrame:
    def select_nodes(tree: DataFrame, side: str) -> DataFrame:
        nodes = tree.where(F.col("level") == level)
        if parents is not None:
            nodes = nodes.withColumn("parent", _parent_address()).join(
                parents, "parent", "semi"
            )
        return nodes.select("address", F.struct("digest", "record.*").alias(side))

    joined = select_nodes(expected, "expected").join(
        select_nodes(found, "found"), "address", "full"
    )
    return materialize_as_table(
        joined.where("expected.digest IS DISTINCT FROM found.digest")
    )


def locate_corruption(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Return one row per location where a replica's tree, ``found``, differs from ``expected``.

    Each row has the ``file``, ``offset`` and ``length``, the ``record_id`` and ``url`` if either
    side is readable, both digests, and one of these values as its ``finding``:

    - ``corrupt``: the replica's bytes at this location are not a valid record;
    - ``expected_corrupt``: the reference copy is unreadable at this location;
    - ``moved``: the record is intact, but the replica has it at a different location;
    - ``altered``: the replica has a different record at this location;
    - ``missing``: no record in the replica starts at this location;
    - ``extra``: the replica has a record that is not expected anywhere.

    Identical replicas produce no rows, even if both have the same corruption. An empty file is
    treated as absent.
    """
    leaves = find_differing_leaves(expected, found)
    flagged = leaves
    for side, other_side in (("expected", "found"), ("found", "expected")):
        other_digests = leaves.where(f"{other_side}.readable").select(
            f"{other_side}.digest"
        )
        flagged = flagged.withColumn("digest", F.col(f"{side}.digest"))
        flagged = with_match_flag(flagged, other_digests, "digest", f"{side}_elsewhere")
    is_missing = F.col("expected").isNotNull() & ~F.col("expected_elsewhere")
    is_unexpected = F.col("found").isNotNull() & ~F.col("found_elsewhere")
    finding = (
        F.when(~F.col("found.readable"), "corrupt")
        .when(~F.col("expected.readable"), "expected_corrupt")
        .when(is_missing & is_unexpected, "altered")
        .when(is_missing, "missing")
        .when(is_unexpected, "extra")
        .when(F.col("expected_elsewhere"), "moved")
    )
    # A row without a finding is the new location of a record that is already reported as moved.
    findings = flagged.withColumn("finding", finding).dropna(subset="finding")
    expected_record = F.when(F.col("finding") != "extra", F.col("expected"))
    fields = ("file", "offset", "length", "record_id", "url")
    return findings.select(
        *(
            F.coalesce(expected_record[name], F.col("found")[name]).alias(name)
            for name in fields
        ),
        "finding",
        F.lower(F.hex("expected.digest")).alias("expected_sha256"),
        F.lower(F.hex("found.digest")).alias("found_sha256"),
    )


def audit_replica(spark: SparkSession, original: str, replica: str) -> DataFrame:
    """Run ``locate_corruption`` on two archive folders, writing their trees to shared scratch."""
    build_tasks = [
        partial(build_tree, spark, folder, new_scratch_path(spark))
        for folder in (original, replica)
    ]
    return locate_corruption(*run_concurrently(spark, build_tasks))
