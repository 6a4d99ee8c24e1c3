"""Find passages shared between documents by compacting a word-level De Bruijn graph.

Each k-gram is an edge from the node of its first k - 1 words to the node of its last k - 1, so a
document is a walk through the graph and its edge i connects its node i to node i + 1.

1. ``find_repeated_edges`` shuffles the edges by hash. An edge that occurs in several documents is
   identified by a source location: the document and position of an earlier occurrence.
2. ``compact_paths`` joins each node's incoming and outgoing edges. A node is dropped if the walk
   matches its source on both sides; the remaining nodes are junctions, where walks merge or
   diverge. Each path between junctions represents a whole passage.
3. ``verify_paths`` reads both the copy and the source at their locations and keeps the paths whose
   words match. The shuffle can therefore use short hashes without collisions affecting the result.

Texts are keyed by ``doc_id`` and ``variant``, which together must be unique and not null.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.chunks import chunked_udf, map_chunks
from tillroll.llm.words import Words
from tillroll.operators.joins import lookup_join, prefilter_by_keys
from tillroll.workspace import ScratchTable, materialize, releasing_shuffles

TEXT = ["doc_id", "variant"]
# Key of a text aligned with its source, which has the same edges at an offset of ``shift``.
TRACK = [*TEXT, "source_id", "source_variant", "shift"]

EDGE = np.dtype(
    [("tag", "u4"), ("position", "i4"), ("doc_id", "i8"), ("variant", "i8")]
)
PATH = np.dtype([(name, "i8") for name in (*TRACK, "start", "end")])

# Bytes of input text per map-side combine and per shuffle bucket, respectively.
COMBINED_BYTES = 4 << 20
BUCKET_BYTES = 4 << 20

SHUFFLE_SEED, CHECK_SEED = 1, 2
# Digests are truncated to 62 bits so that Spark can subtract them without overflow.
DIGEST_MASK = (1 << 62) - 1


def find_shared_paths(texts: DataFrame, k: int) -> DataFrame:
    """Return each text's edge ranges ``start:end`` that also occur under a smaller ``doc_id``.

    If an edge repeats within one text, only its first occurrence is guaranteed to be returned.
    """
    with releasing_shuffles(texts.sparkSession):
        with ScratchTable(find_repeated_edges(texts, k)) as edges:
            compacted = ScratchTable(compact_paths(edges))
        with compacted as paths:
            return verify_paths(paths, texts, k)


def find_repeated_edges(texts: DataFrame, k: int) -> DataFrame:
    """Return the edge ranges ``start:end`` whose hashes also occur at a source location.

    Edges are shuffled as one packed binary value per chunk and bucket, and the bucket count scales
    with the input to keep buckets small. Each chunk resolves its duplicates map-side and emits
    every edge once, so even a passage in a third of all documents adds only one entry per chunk to
    its buckets.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(text_bytes // BUCKET_BYTES, 8 * num_partitions)
    # Sort so that task retries produce the same chunks and each edge's earliest text comes first.
    blocks = map_chunks(
        texts.sortWithinPartitions(*TEXT),
        partial(_build_edge_blocks, k=k, buckets=buckets),
        "bucket int, edges binary, settled binary",
        size=COMBINED_BYTES,
    )
    schema = ", ".join(f"{name} long" for name in PATH.names)
    # Buckets are evenly sized, so assign them round-robin; hashing would double some tasks' load.
    partitioned = blocks.repartitionById(num_partitions, F.col("bucket"))
    return partitioned.groupBy("bucket").applyInArrow(_find_repeats_in_bucket, schema)


def _build_edge_blocks(chunk: pa.RecordBatch, k: int, buckets: int) -> dict:
    """Pack a chunk's distinct edges by bucket, plus one row for the duplicates within the chunk."""
    hashes, bounds = Words.split(chunk["text"]).windows(k, SHUFFLE_SEED)
    text_idx = arrays.row_indices(bounds)
    edges = np.empty(len(hashes), EDGE)
    edges["tag"], edges["position"] = hashes.astype(np.uint32), arrays.positions_in_row(
        bounds
    )
    for name in TEXT:
        edges[name] = chunk[name].to_numpy()[text_idx]

    dup_idx = arrays.find_duplicate_indices(hashes)
    _, first, inverse = np.unique(
        hashes[dup_idx], return_index=True, return_inverse=True
    )
    first_per_text = np.sort(
        np.unique(text_idx[dup_idx] * len(first) + inverse, return_index=True)[1]
    )
    copy_idx = dup_idx[first_per_text]
    source_idx = dup_idx[first[inverse[first_per_text]]]
    # Only a smaller doc_id resolves an edge locally. Under the smallest doc_id, the first
    # occurrence in every variant is still shuffled.
    is_later = edges["doc_id"][copy_idx] > edges["doc_id"][source_idx]
    local_paths = _merge_adjacent_paths(
        _edges_to_paths(edges[copy_idx[is_later]], edges[source_idx[is_later]])
    )
    shuffle_idx = np.concatenate(
        [np.delete(np.arange(len(hashes)), dup_idx), copy_idx[~is_later]]
    )

    bucket_ids = (hashes[shuffle_idx] >> np.uint64(32)).astype(np.int64) % buckets
    by_bucket = np.sort(bucket_ids << 32 | shuffle_idx)
    used_buckets, sizes = np.unique(by_bucket >> 32, return_counts=True)
    byte_offsets = arrays.lengths_to_offsets(np.append(sizes, 0)) * EDGE.itemsize
    return {
        "bucket": np.append(
            used_buckets, hash(tuple(chunk[name][0].as_py() for name in TEXT)) % buckets
        ),
        "edges": arrays.to_bytes(edges.take(by_bucket & 0xFFFFFFFF), byte_offsets),
        "settled": [b""] * len(used_buckets) + [local_paths.tobytes()],
    }


def _find_repeats_in_bucket(blocks: pa.Table) -> pa.Table:
    """Link edges whose hash tag occurs in several documents to that tag's earliest occurrence."""
    edges = arrays.from_bytes(blocks["edges"].combine_chunks())[0].view(EDGE)
    local_paths = arrays.from_bytes(blocks["settled"].combine_chunks())[0].view(PATH)
    edges = edges[arrays.find_duplicate_indices(edges["tag"])]
    edges = edges[
        np.lexsort([edges[name] for name in ("position", "variant", "doc_id", "tag")])
    ]
    _, first, counts = np.unique(edges["tag"], return_index=True, return_counts=True)
    is_copy = np.repeat(
        edges["doc_id"][first] < edges["doc_id"][first + counts - 1], counts
    )
    is_copy[first] = False
    paths = np.concatenate(
        [
            local_paths,
            _edges_to_paths(edges[is_copy], edges[np.repeat(first, counts)[is_copy]]),
        ]
    )
    paths = paths[np.lexsort([paths["start"], paths["doc_id"]])]
    return pa.table({name: paths[name] for name in PATH.names})


def _edges_to_paths(edges: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Convert each edge and its source to a single-edge path."""
    paths = np.empty(len(edges), PATH)
    paths["doc_id"], paths["variant"] = edges["doc_id"], edges["variant"]
    paths["source_id"], paths["source_variant"] = sources["doc_id"], sources["variant"]
    paths["shift"] = sources["position"] - edges["position"]
    paths["start"], paths["end"] = edges["position"], edges["position"] + 1
    return paths


def _merge_adjacent_paths(paths: np.ndarray) -> np.ndarray:
    """Merge consecutive paths that are contiguous and have the same ``TRACK`` key."""
    is_boundary = np.ones(len(paths) + 1, bool)
    previous, current = paths[:-1], paths[1:]
    is_boundary[1:-1] = (previous[TRACK] != current[TRACK]) | (
        previous["end"] != current["start"]
    )
    merged = paths[is_boundary[:-1]]
    merged["end"] = paths["end"][is_boundary[1:]]
    return merged


def compact_paths(edges: DataFrame) -> DataFrame:
    """Merge edge ranges into maximal paths ``start:end`` along which a text matches its source."""
    outgoing = edges.select(
        *TRACK, F.col("start").alias("node"), F.lit(True).alias("leaves")
    )
    incoming = edges.select(
        *TRACK, F.col("end").alias("node"), F.lit(True).alias("arrives")
    )
    junctions = outgoing.join(incoming, ["node", *TRACK], "full").where(
        F.col("leaves").isNull() | F.col("arrives").isNull()
    )
    next_junction = F.lead("node").over(Window.partitionBy(*TRACK).orderBy("node"))
    return (
        junctions.withColumn("end", next_junction)
        .where("leaves")
        .select(*TRACK, F.col("node").alias("start"), "end")
    )


def verify_paths(paths: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Return the paths whose words actually occur in a document with a smaller ``doc_id``.

    A source span and all occurrences that reference it are grouped by a digest of their words.
    Unrelated edges with colliding tags thus fall into separate groups, and each group still
    resolves to its own earliest document. The result is backed by materialized data.
    """
    source_span = F.struct(
        F.col("source_id").alias("doc_id"),
        F.col("source_variant").alias("variant"),
        *(
            (F.col(endpoint) + F.col("shift")).alias(endpoint)
            for endpoint in ("start", "end")
        ),
    )
    copies = paths.select(source_span.alias("stretch"), *TEXT, "start", "end")
    occurrences = copies.unionByName(copies.select("stretch", "stretch.*").distinct())
    with ScratchTable(compute_junction_digests(occurrences, texts, k)) as junctions:
        for endpoint in ("start", "end"):
            endpoint_digests = junctions.toDF(*TEXT, endpoint, f"at_{endpoint}")
            occurrences = lookup_join(occurrences, endpoint_digests, [*TEXT, endpoint])
        digest = (F.col("at_end") - F.col("at_start")).bitwiseAND(DIGEST_MASK)
        with_digests = materialize(occurrences.withColumn("digest", digest))
    earliest = with_digests.groupBy("stretch", "digest").agg(
        F.min("doc_id").alias("earliest_id")
    )
    return (
        lookup_join(with_digests, earliest, ["stretch", "digest"])
        .where(F.col("doc_id") > F.col("earliest_id"))
        .select(*TEXT, "start", "end")
    )


def compute_junction_digests(
    occurrences: DataFrame, texts: DataFrame, k: int
) -> DataFrame:
    """Compute the ``running`` sum of a text's unitig digests at each junction ``node``.

    A unitig is the segment between two adjacent junctions, and every path is a chain of unitigs.
    Each source is thus read once and yields at most one row per word, however many copies overlap.
    """
    junctions = (
        occurrences.select(*TEXT, F.explode(F.array("start", "end")).alias("node"))
        .distinct()
        .groupBy(*TEXT)
        .agg(F.collect_list("node").alias("node"))
    )
    digests_udf = chunked_udf(partial(_cumulative_digests, k=k), "array<long>")
    return (
        prefilter_by_keys(texts, junctions, "doc_id")
        .join(junctions, TEXT)
        .withColumn("running", digests_udf("text", "node"))
        .select(*TEXT, F.inline(F.arrays_zip("node", "running")))
    )


def _cumulative_digests(texts: pa.Array, nodes: pa.Array, k: int) -> pa.Array:
    hashes, bounds = Words.split(texts).windows(k, CHECK_SEED)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    positions, node_bounds = arrays.from_lists(nodes)
    starts = bounds[arrays.row_indices(node_bounds)]
    digests = (
        prefix_sums[starts + positions.to_numpy()] - prefix_sums[starts]
    ) & np.uint64(DIGEST_MASK)
    return arrays.to_lists(digests.astype(np.int64), node_bounds)
