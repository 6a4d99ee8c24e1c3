"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

A covering family (Pagh, 2016) is a set of bit masks such that, for any ``radius`` bits in which two
fingerprints differ, at least one mask excludes them all. The pair shares a bucket under that mask,
so there are no false negatives. Oversized buckets are split recursively on the remaining free bits.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.chunks import chunked_udf, map_chunks
from tillroll.llm.tables import document_key, sanitised_text
from tillroll.operators.identity import connected_components
from tillroll.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    split_by_keys,
    union_all,
)
from tillroll.workspace import materialize

HASH_SEED = 42
MAX_RADIUS = 7


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text column as a long.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, counting duplicates. A text shorter than one shingle is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    return chunked_udf(partial(_compute_fingerprints, width=shingle_words), "long")(
        text
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.binary()).fill_null(b"").to_pylist()):
        words = text.lower().split()
        shingles = zip(*(words[offset:] for offset in range(min(width, len(words)))))
        hashes = b"".join(
            [xxhash.xxh64_digest(b" ".join(shingle), HASH_SEED) for shingle in shingles]
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        majority_bits[row] = 2 * bits.sum(axis=0, dtype=np.int32) > len(bits)
    return pa.array(np.packbits(majority_bits).view(">i8").astype(np.int64))


def build_covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build masks containing ``fixed_bits`` such that some mask excludes any ``radius`` other bits.

    Each free bit is assigned a nonzero vector of radius + 1 bits. Each such vector v defines a mask
    of the bits whose vectors have an odd dot product with v. Any ``radius`` vectors are orthogonal
    to some v, whose mask therefore excludes their bits. Masks are signed to match Spark's longs.
    """
    # Put unit vectors first and the rest in hash order, so that even a few bits populate every mask.
    vector_hashes = arrays.mix64(np.arange(2 << radius))
    vectors = sorted(
        range(1, 2 << radius), key=lambda v: (v.bit_count() > 1, vector_hashes[v])
    )
    free_bits = [
        bit
        for bit in (*(1 << shift for shift in range(63)), -1 << 63)
        if not fixed_bits & bit
    ]
    bit_codes = [
        (bit, vectors[index % len(vectors)]) for index, bit in enumerate(free_bits)
    ]
    return sorted(
        {
            fixed_bits
            + sum(bit for bit, code in bit_codes if (code & v).bit_count() % 2)
            for v in vectors
        }
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int = 3, bucket_size: int = 512
) -> DataFrame:
    """Find edges (``node``, ``neighbour``) connecting all distinct fingerprints within ``radius``.

    A bucket of up to ``bucket_size`` fingerprints is compared in one task, which emits fewer edges
    than the bucket has members. Larger buckets are split by further masks, each fixing about half
    of the free bits. This terminates quickly because b free bits allow only 2^b fingerprints.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_size < 1:
        raise ValueError(
            f"the radius must be 0 to {MAX_RADIUS}, and a bucket must hold something"
        )
    pending = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("parent"))
    # With very few free bits, a mask may fix no new bits. Its buckets are already small.
    is_oversized = (F.col("count") > bucket_size) & F.col("bucket.divisible")
    parent_masks, buckets = [0], []
    while parent_masks:
        members = _assign_buckets(
            pending, {mask: build_covering_masks(radius, mask) for mask in parent_masks}
        )
        sizes = materialize(members.groupBy("bucket").count().where(F.col("count") > 1))
        members = materialize(
            lookup_join(prefilter_by_keys(members, sizes, "bucket"), sizes, "bucket")
        )
        small_buckets = members.where(~is_oversized).groupBy("bucket")
        buckets.append(
            small_buckets.agg(F.collect_set("fingerprint").alias("members")).drop(
                "bucket"
            )
        )
        parent = F.col("bucket.mask").alias("parent")
        pending = members.where(is_oversized).select("fingerprint", parent).distinct()
        parent_masks = [
            row.parent
            for row in sizes.where(is_oversized).select(parent).distinct().collect()
        ]
    find_edges = partial(_find_spanning_edges, radius=radius)
    return map_chunks(
        union_all(buckets), find_edges, "node long, neighbour long", sized_by="members"
    )


def _assign_buckets(fingerprints: DataFrame, masks: dict[int, list[int]]) -> DataFrame:
    """Assign each ``fingerprint`` to one ``bucket`` per mask listed for its ``parent`` mask."""
    entries = (
        f"{parent}L, array({'L, '.join(map(str, masks[parent]))}L)" for parent in masks
    )
    mask = F.explode(F.expr(f"map({', '.join(entries)})[parent]"))
    bucket = F.expr(
        "struct(mask, fingerprint & mask AS value, mask != parent AS divisible)"
    )
    return fingerprints.withColumn("mask", mask).select(
        bucket.alias("bucket"), "fingerprint"
    )


def _find_spanning_edges(chunk: pa.RecordBatch, radius: int) -> dict:
    """Link each fingerprint to the smallest one in its connected component within the bucket."""
    members, offsets = arrays.from_lists(chunk["members"])
    members = members.to_numpy()[
        np.lexsort([members.to_numpy(), arrays.row_indices(offsets)])
    ]
    roots = members.copy()
    for start, end in pairwise(offsets.tolist()):
        bucket = members[start:end].view(np.uint64)
        adjacency = np.bitwise_count(bucket[:, None] ^ bucket) <= radius
        labels = adjacency.argmax(axis=1)
        prev_labels = np.arange(len(bucket))
        while (labels != prev_labels).any():
            labels, prev_labels = (
                np.where(adjacency, labels[labels], len(bucket)).min(axis=1),
                labels,
            )
        roots[start:end] = members[start + labels]
    return {"node": members[members != roots], "neighbour": roots[members != roots]}


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_size: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Documents are linked if the Hamming distance between their fingerprints is at most ``radius``.
    ``component_id`` is the smallest id in the document's connected component. Identical
    fingerprints are deduplicated before the search, regardless of how many there are.

    Null and empty texts have fingerprint 0 and are linked like any other. Duplicate rows and ids
    each produce an output row. A row with a null id gets its group's ``component_id``, which is
    null if no member has an id. Other columns are ignored.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, radius, bucket_size)
    return groups.selectExpr(
        "document.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_size: int = 512
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by content. Rows
    that a Bloom filter identifies as having no duplicates pass through without a shuffle.
    """
    duplicate_groups = materialize(
        _assign_duplicate_groups(docs, shingle_words, radius, bucket_size).where(
            "size > 1"
        )
    )
    rows = docs.select(document_key(), F.struct("*").alias("row"))
    candidates, singletons = split_by_keys(rows, duplicate_groups, "document")
    content_hash = F.xxhash64(F.col("row").dropFields("text").cast("string"))
    deduplicated = candidates.groupBy("document").agg(
        F.min_by("row", content_hash).alias("row")
    )
    keys_to_drop = (
        duplicate_groups.where(F.col("document") != F.col("first"))
        .select("document")
        .distinct()
    )
    return singletons.union(deduplicated.join(keys_to_drop, "document", "anti")).select(
        "row.*"
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint``, and group's ``first`` key and ``size``."""
    fingerprint_col = fingerprint(sanitised_text(), shingle_words).alias("fingerprint")
    rows = materialize(docs.select(document_key(), fingerprint_col))
    sort_key = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document")
    copy_count = F.count("*").alias("copies")
    nodes = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("order"), copy_count)
    )
    labels = connected_components(find_near_duplicate_edges(nodes, radius, bucket_size))
    nodes = lookup_join(
        nodes, labels.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    nodes = materialize(
        nodes.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups = nodes.groupBy("component").agg(
        F.min("order")["document"].alias("first"), F.sum("copies").alias("size")
    )
    groups = lookup_join(nodes, groups, "component").select(
        "fingerprint", "first", "size"
    )
    return lookup_join(rows, groups, "fingerprint")
