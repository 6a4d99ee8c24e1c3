"""Substring deduplication: remove spans that already occur in an earlier document."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.chunks import chunked_udf, to_struct_array
from tillroll.llm.de_bruijn import CHECK_SEED, TEXT, find_shared_paths
from tillroll.llm.tables import unpack_row_struct
from tillroll.llm.words import Words, coverage_mask
from tillroll.operators.joins import lookup_join, split_by_keys, union_all
from tillroll.workspace import materialize, materialize_if_nonempty

DEDUP_RESULT_SCHEMA = (
    "struct<text: string, n_words: long, n_removed: long,"
    " removed_spans: array<struct<start: long, end: long>>>"
)


def remove_repeated_spans(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word covered by a ``window``-word n-gram also found under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim, always against the original input.
    Every row is returned with its deduplicated ``text``, plus ``n_words`` (before removal),
    ``n_removed`` and ``removed_spans`` (word ranges ``start:end``), which overwrite columns of the
    same names. Whitespace following a removed word is also removed; other formatting is preserved.

    Null and empty texts have no words and are unchanged. Spans repeated only within one document
    are kept. Rows sharing a ``doc_id`` are processed independently and are not deduplicated against
    each other. Rows with a null id are excluded from the comparison, so their text is unchanged.

    Rows that a Bloom filter identifies as unaffected are not shuffled for the removal step.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    rows, texts = _disambiguate_doc_ids(docs)
    paths = find_shared_paths(texts, window).groupBy(*TEXT)
    paths = materialize(
        paths.agg(F.collect_list(F.struct("start", "end")).alias("paths"))
    )
    candidates, unaffected = split_by_keys(rows, paths, "doc_id")
    with_paths = union_all(
        [lookup_join(candidates, paths, TEXT, "left"), unaffected], fill_missing=True
    )
    # Mark the UDF nondeterministic so that a downstream filter does not make Spark evaluate it twice.
    dedup_udf = chunked_udf(
        partial(_remove_spans, window=window), DEDUP_RESULT_SCHEMA
    ).asNondeterministic()
    result = with_paths.select(
        "row", dedup_udf(F.col("row.text").cast("string"), "paths").alias("cut")
    )
    result_columns = result.select("cut.*").columns
    return unpack_row_struct(
        result, **{name: F.col("cut")[name] for name in result_columns}
    )


def _disambiguate_doc_ids(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all ``row`` structs and the distinct texts, both keyed by id and variant.

    The variant is a hash of the text for duplicate ids. For unique ids it is 0, which adds almost
    no shuffle cost.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    duplicate_flags = rows.groupBy("doc_id").agg((F.count("*") > 1).alias("repeats"))
    rows = lookup_join(
        rows,
        materialize_if_nonempty(duplicate_flags.where("repeats")),
        "doc_id",
        "left",
    )
    rows = rows.withColumn(
        "variant", F.when(F.col("repeats"), F.xxhash64("row.text")).otherwise(0)
    )
    rows_with_id = rows.where(F.col("doc_id").isNotNull())
    columns = [*TEXT, F.col("row.text").cast("string").alias("text")]
    unique_id_texts = rows_with_id.where(F.col("repeats").isNull()).select(*columns)
    return rows, unique_id_texts.unionByName(
        rows_with_id.where("repeats").select(*columns).distinct()
    )


def _remove_spans(texts: pa.Array, paths: pa.Array, window: int) -> pa.StructArray:
    words = Words.split(texts)
    is_removed = _build_removal_mask(words, paths, window)
    is_text_boundary = np.zeros(len(is_removed) + 1, bool)
    is_text_boundary[words.bounds] = True
    is_boundary = is_text_boundary | np.diff(is_removed, prepend=False, append=False)
    first = np.flatnonzero(is_removed & is_boundary[:-1])
    last = np.flatnonzero(is_removed & is_boundary[1:])
    span_offsets = np.searchsorted(first, words.bounds)
    text_indices = arrays.row_indices(span_offsets)

    _, byte_offsets = arrays.from_bytes(texts)
    starts = words.starts[first]
    ends = np.minimum(
        np.append(words.starts, len(words.data))[last + 1],
        byte_offsets[text_indices + 1],
    )
    split_points = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(
        np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points)
    )
    output_offsets = (
        byte_offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
    )
    output_texts = arrays.to_bytes(words.data[keep_mask], output_offsets).view(
        pa.string()
    )

    spans = to_struct_array(
        start=first - words.bounds[text_indices],
        end=last + 1 - words.bounds[text_indices],
    )
    return to_struct_array(
        text=pc.if_else(texts.is_valid(), output_texts, None),
        n_words=words.counts,
        n_removed=arrays.row_sums(is_removed, words.bounds),
        removed_spans=arrays.to_lists(spans, span_offsets),
    )


def _build_removal_mask(words: Words, paths: pa.Array, window: int) -> np.ndarray:
    """Flag the words covered by the paths' edges, at every occurrence of an edge in its text."""
    hashes, window_offsets = words.windows(window, CHECK_SEED)
    flat_paths, path_offsets = arrays.from_lists(paths)
    base_offsets = window_offsets[arrays.row_indices(path_offsets)]
    starts, ends = (
        base_offsets + flat_paths.field(name).to_numpy() for name in ("start", "end")
    )
    edge_keys = hashes + arrays.mix64(arrays.row_indices(window_offsets))
    shared_keys = pa.array(edge_keys[coverage_mask(starts, ends, len(hashes))])
    match_starts = words.window_starts(window)[0][
        arrays.as_numpy(pc.is_in(edge_keys, shared_keys))
    ]
    return coverage_mask(match_starts, match_starts + window, len(words.starts))
