"""Detect benchmark items in training documents using rare seeds and local alignment.

A seed is a word trigram from an item that is unlikely to occur by chance. Documents are joined to
items on their seeds, and a passage that contains several seeds of one item is aligned with that
item to confirm the match. Alignment tolerates word substitutions, insertions and deletions; case
and punctuation are ignored throughout. Only a fixed-size bitmap is sent to every task, so the
benchmark may be of any size.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.alignment import MATCH, Alignment, align
from tillroll.llm.chunks import map_chunks
from tillroll.llm.tables import document_key, sanitised_text
from tillroll.llm.words import Words
from tillroll.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    split_by_keys,
    anti_join,
)
from tillroll.workspace import materialize

DOCUMENT_KEY_SCHEMA = "document struct<doc_id: long, text_hash: long>"
BITMAP_BITS = 1 << 26
# Smoothing term added to the corpus word count, so that no word looks common in a tiny corpus.
UNSEEN_WORDS = 100_000


@dataclass(frozen=True)
class SearchConfig:
    """Thresholds for seed selection and matching.

    A seed's ``chance`` is the product of its words' relative frequencies in the corpus, so a
    frequently copied item does not lose its seeds. N-grams shared by more than ``max_items`` items
    are dropped as boilerplate (a preamble, for example) if they cover less than half of an item's
    words. Otherwise they are candidate seeds like the item-specific n-grams, however many items use
    that template. An item keeps at least the ``min_seeds`` rarest n-grams of each group, shared and
    item-specific, so that neither displaces the other.

    A match must score at least as much as an exact copy of ``min_share`` of the item, with that
    length clamped between ``min_words`` and ``sure_words``. An item shorter than ``min_words`` must
    match in full.
    """

    seed_words: int = 3
    max_chance: float = 1e-8
    max_items: int = 20
    min_seeds: int = 8
    min_share: float = 0.4
    min_words: int = 8
    sure_words: int = 13


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the best match for each ``document`` key and each ``item_id`` it contains.

    A match has the document's word range ``start:end`` and a ``score``: its alignment score as a
    fraction of an exact copy's. Items with the same words are deduplicated to their smallest id.
    """
    texts = (
        _with_document_key(docs)
        .select("document", "row.text")
        .select("document", sanitised_text())
    )
    items = materialize(_deduplicate_items(benchmark, config))
    seeds = materialize(_select_rare_seeds(items, texts, config))
    passages = materialize(_find_candidate_passages(texts, seeds, config))
    passages_by_doc = (
        lookup_join(passages, items.select("item", "item_id", "words"), "item")
        .groupBy("document")
        .agg(
            F.collect_list(F.struct("item_id", "words", "start", "end")).alias(
                "passages"
            )
        )
    )
    aligned = map_chunks(
        prefilter_by_keys(texts, passages, "document")
        .distinct()
        .join(passages_by_doc, "document"),
        _align_passages,
        f"{DOCUMENT_KEY_SCHEMA}, item_id long, length long, points long, start long, end long",
    )
    length = F.col("length")
    min_length = F.greatest(length * config.min_share, F.lit(config.min_words))
    score = (F.col("points") / (MATCH * length)).alias("score")
    return (
        aligned.where(
            F.col("points")
            >= MATCH * F.least(min_length, length, F.lit(config.sure_words))
        )
        .groupBy("document", "item_id")
        .agg(F.max(F.struct(score, -F.col("start"), "start", "end")).alias("best"))
        .select("document", "item_id", "best.score", "best.start", "best.end")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match for every input row.

    Without a match, ``score`` is 0 and ``item_id``, ``start`` and ``end`` are null. Ties go to the
    earliest match in the text. Null or empty texts never match, nor do items shorter than a seed.
    Duplicate rows, duplicate ids and null ids each produce a row, evaluated on its own text. An
    empty benchmark flags nothing. Other columns are ignored.
    """
    best_match = F.min(
        F.struct(-F.col("score"), "start", "item_id", "score", "end")
    ).alias("best")
    leaks = find_leaks(docs, benchmark, config).groupBy("document")
    leaks = leaks.agg(F.count("*").alias("n_items"), best_match)
    return lookup_join(
        _with_document_key(docs).select("document"), leaks, "document", "left"
    ).select(
        "document.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("best.score", F.lit(0.0)).alias("score"),
        "best.item_id",
        "best.start",
        "best.end",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` does not flag, with all their columns.

    Rows that a Bloom filter shows to be clean bypass the shuffle.
    """
    leaks = materialize(find_leaks(docs, benchmark, config).select("document"))
    candidates, clean = split_by_keys(_with_document_key(docs), leaks, "document")
    return clean.union(anti_join(candidates, leaks, "document")).select("row.*")


def _with_document_key(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), F.struct("*").alias("row"))


class HashBitmap:
    """Fixed-size membership filter over the low bits of a hash column, with no false negatives."""

    def __init__(self, rows: DataFrame, column: str):
        bitmap_words = (
            rows.groupBy(F.expr(f"({column} & {BITMAP_BITS - 1}) >> 6").alias("place"))
            .agg(F.expr(f"bit_or(1L << int({column} & 63))").alias("bits"))
            .toArrow()
        )
        self._words = np.zeros(BITMAP_BITS // 64, np.int64)
        self._words[bitmap_words["place"].to_numpy()] = bitmap_words["bits"].to_numpy()

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return self._words[(hashes & BITMAP_BITS - 1) >> 6] >> (hashes & 63) & 1 == 1


def _deduplicate_items(benchmark: DataFrame, config: SearchConfig) -> DataFrame:
    """Return each ``item`` key with its smallest id and hashed ``words`` and n-grams (``runs``)."""

    def hash_items(chunk: pa.RecordBatch) -> dict:
        words = Words.folded(chunk["text"])
        ngrams, ngram_bounds = words.windows(config.seed_words)
        return {
            "item_id": chunk["item_id"],
            "words": arrays.to_lists(words.hashes().view(np.int64), words.bounds),
            "runs": arrays.to_lists(ngrams.view(np.int64), ngram_bounds),
        }

    texts = benchmark.select(F.col("item_id").cast("long"), sanitised_text())
    return (
        map_chunks(
            texts, hash_items, "item_id long, words array<long>, runs array<long>"
        )
        .groupBy("words", "runs")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.xxhash64("words"))
    )


def _compute_word_frequencies(texts: DataFrame, word_filter: HashBitmap) -> DataFrame:
    """Compute the log frequency (``log_rate``) of each corpus ``word`` that passes the filter."""

    def count_words(chunk: pa.RecordBatch) -> dict:
        """Count the words in a chunk, grouping those that fail the filter under null."""
        hashes = Words.folded(chunk["text"]).hashes().view(np.int64)
        words, counts = pc.value_counts(
            pa.array(hashes, mask=~word_filter.may_hold(hashes))
        ).flatten()
        return {"word": words, "uses": counts}

    word_counts = map_chunks(texts.select("text"), count_words, "word long, uses long")
    word_counts = materialize(
        word_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    )
    total = (word_counts.agg(F.sum("uses")).first()[0] or 0) + UNSEEN_WORDS
    # Cast to decimal so that sums of the logarithms do not depend on row order.
    log_frequency = F.log(F.col("uses") / total).cast("decimal(9,6)")
    return word_counts.select("word", log_frequency.alias("log_rate"))


def _select_rare_seeds(
    items: DataFrame, texts: DataFrame, config: SearchConfig
) -> DataFrame:
    """Select the rare n-grams from ``_extract_candidate_ngrams`` as seeds.

    ``n_seeds`` is the number of the item's seeds in the same group, shared or item-specific.
    """
    words = items.select("item", F.posexplode("words").alias("place", "word"))
    word_freqs = lookup_join(
        words, _compute_word_frequencies(texts, HashBitmap(words, "word")), "word"
    )
    ngram_start = F.explode(F.sequence(F.col("place") - config.seed_words + 1, "place"))
    # An n-gram containing a word that is absent from the corpus can never match.
    matchable = (
        word_freqs.withColumn("offset", ngram_start)
        .groupBy("item", "offset")
        .agg(
            F.exp(F.sum("log_rate")).alias("chance"), F.count("*").alias("known_words")
        )
        .where(F.col("known_words") == config.seed_words)
    )
    group_window = Window.partitionBy("item", "shared")
    is_rarest = (
        F.row_number().over(group_window.orderBy("chance", "offset"))
        <= config.min_seeds
    )
    return (
        _extract_candidate_ngrams(items, config)
        .join(matchable, ["item", "offset"])
        .withColumn("chosen", is_rarest | (F.col("chance") <= config.max_chance))
        .where("chosen")
        .select(
            "seed",
            "item",
            "offset",
            "length",
            F.count("*").over(group_window).alias("n_seeds"),
        )
    )


def _extract_candidate_ngrams(items: DataFrame, config: SearchConfig) -> DataFrame:
    """Return each item's non-boilerplate n-grams with their first ``offset`` and ``shared`` flag."""
    length = F.size("words").alias("length")
    ngrams = (
        items.select("item", length, F.posexplode("runs").alias("offset", "seed"))
        .groupBy("item", "length", "seed")
        .agg(F.collect_list("offset").alias("offsets"))
    )
    shared_flags = ngrams.groupBy("seed").agg(
        (F.count("*") > config.max_items).alias("shared")
    )
    group_window = Window.partitionBy("item", "shared")
    # N-grams overlap, so count only the words that the previous n-gram does not cover.
    offset_delta = F.col("offset") - F.lag("offset").over(
        group_window.orderBy("offset")
    )
    return (
        lookup_join(ngrams, shared_flags, "seed")
        .withColumn("first_offset", F.array_min("offsets"))
        .withColumn("offset", F.explode("offsets"))
        .withColumn("new_words", F.least(offset_delta, F.lit(config.seed_words)))
        .withColumn(
            "minor", 2 * F.sum("new_words").over(group_window) < F.col("length")
        )
        .where(
            ~(F.col("shared") & F.col("minor"))
            & (F.col("offset") == F.col("first_offset"))
        )
        .select("item", "length", "seed", "offset", "shared")
    )


def _find_candidate_passages(
    texts: DataFrame, seeds: DataFrame, config: SearchConfig
) -> DataFrame:
    """Find document word ranges ``start:end`` that contain two distinct seeds of an ``item``.

    One seed is enough if it is the only one in its group, shared or item-specific.

    Each seed hit implies a start position for the item. Hits are binned into two grids, offset by
    half a cell, with cells twice the item's length. The hits of one copy thus share a cell despite
    insertions or deletions between them, and a passage is at most a few times as long as its item.
    """
    seed_filter = HashBitmap(seeds, "seed")

    def find_hits(chunk: pa.RecordBatch) -> dict:
        hashes, bounds = Words.folded(chunk["text"]).windows(config.seed_words)
        hit_idx = np.flatnonzero(seed_filter.may_hold(hashes.view(np.int64)))
        text_idx = np.searchsorted(bounds, hit_idx, side="right") - 1
        return {
            "document": chunk["document"].take(text_idx),
            "position": hit_idx - bounds[text_idx],
            "seed": hashes.view(np.int64)[hit_idx],
        }

    hits = lookup_join(
        map_chunks(
            texts, find_hits, f"{DOCUMENT_KEY_SCHEMA}, position long, seed long"
        ),
        seeds,
        "seed",
    )
    item_start = F.col("position") - F.col("offset")
    length = F.col("length")
    half_cell = F.floor(item_start / length)
    margin = F.ceil(length / 2)
    return (
        hits.withColumn("cell", F.explode(F.array(half_cell - 1, half_cell)))
        .groupBy("document", "item", "length", "cell")
        .agg(
            F.min("n_seeds").alias("n_seeds"),
            (F.min("seed") != F.max("seed")).alias("two_seeds"),
            F.greatest(F.min(item_start) - margin, F.lit(0)).alias("start"),
            (F.max(item_start) + length + margin).alias("end"),
        )
        .where(F.col("two_seeds") | (F.col("n_seeds") == 1))
        .select("document", "item", "start", "end")
        .distinct()
    )


def _align_passages(chunk: pa.RecordBatch) -> dict:
    words = Words.folded(chunk["text"])
    texts = np.split(words.hashes().view(np.int64), words.bounds[1:-1])
    passages, bounds = arrays.from_lists(chunk["passages"])
    item_words, item_bounds = arrays.from_lists(passages.field("words"))
    items = (item_words.to_numpy()[start:end] for start, end in pairwise(item_bounds))
    row_idx = arrays.row_indices(bounds)
    starts, ends = (passages.field(name).to_numpy() for name in ("start", "end"))
    cache = {}

    def align_cached(
        item: np.ndarray, text_idx: int, start: int, end: int
    ) -> Alignment:
        """Align an item, reusing results for items that differ only in words the passage lacks."""
        passage = texts[text_idx][start:end]
        in_passage = np.isin(item, passage)
        key = (text_idx, start, end, in_passage.tobytes(), item[in_passage].tobytes())
        if key not in cache:
            cache[key] = align(item, passage)
        return cache[key]

    scores, match_starts, match_ends = np.array(
        list(map(align_cached, items, row_idx, starts, ends)), np.int64
    ).T
    return {
        "document": chunk["document"].take(row_idx),
        "item_id": passages.field("item_id"),
        "length": np.diff(item_bounds),
        "points": scores,
        "start": starts + match_starts,
        "end": starts + match_ends,
    }
