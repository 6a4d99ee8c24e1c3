"""Text quality rules based on word counts, repetition and metrics from public tokenisers.

Prose similar to a tokeniser's training data has a typical characters-per-token ratio, few byte
fallbacks and high token diversity. Tables, symbol-heavy text, mojibake and repetitive text do not.
Typical values vary by language, so the accepted ranges (bands) are estimated from the corpus.
"""

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.chunks import map_chunks
from tillroll.llm.piece_model import PieceModel
from tillroll.llm.pieces import encode_texts
from tillroll.llm.tables import sanitised_text
from tillroll.llm.text_counts import detect_dominant_scripts, compute_text_counts
from tillroll.llm.words import NOT_WHITESPACE, Words
from tillroll.operators.joins import lookup_join
from tillroll.workspace import materialize


class QualityRule(NamedTuple):
    """Hard limits for a metric, and the minimum margins of its band around the median.

    ``per_doubling`` is the maximum increase in the metric when the text length doubles.
    """

    lowest: float
    highest: float
    below_median: float
    above_median: float
    per_doubling: float = 0.0


QUALITY_RULES = {
    "chars_per_token": QualityRule(0.25, 12.0, below_median=0.2, above_median=0.5),
    "word_chars_per_byte_token": QualityRule(
        0.2, 12.0, below_median=0.2, above_median=0.5
    ),
    "byte_fallback_share": QualityRule(0.0, 1.0, below_median=1.0, above_median=0.1),
    "token_entropy": QualityRule(
        2.0, 32.0, below_median=0.5, above_median=32.0, per_doubling=1.0
    ),
}

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Texts with roughly this many words or more share a single length bucket.
LONG_TEXT_WORDS = 2048
# Minimum sample size for quartiles to be robust to a single outlier.
QUARTILE_PEERS = 5
# The interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349
# Pre-tokenisation pattern for byte-level BPE. Assumes each word has a single leading space.
BYTE_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"

METRICS_SCHEMA = (
    "doc_id long, lang string, text_hash long, script string, n_words long, word_chars long,"
    " n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, "
) + ", ".join(f"{name} double" for name in QUALITY_RULES)


@dataclass(frozen=True)
class Vocabularies:
    """A SentencePiece model with byte fallback, and a byte-level vocabulary as a cross-check."""

    pieces: PieceModel
    byte_level: tiktoken.Encoding


def load_byte_vocabulary(path: str) -> tiktoken.Encoding:
    """Load a vocabulary file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        path, pat_str=BYTE_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Vocabularies,
    max_stddevs: float = 4.5,
    min_peers: int = 30,
    rules: Mapping[str, QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Return ``compute_text_metrics`` metrics with ``base_failed``, ``out_of_band`` and ``kept``.

    ``base_failed`` flags texts with fewer than 50 words or over half their words in repeated
    n-grams. ``out_of_band`` lists the metrics more than ``max_stddevs`` robust standard deviations
    from the peer median. Peers are distinct texts in the same language and length bucket that pass
    the base rule. A text is ``kept`` if it passes the base rule and no metric is out of band.

    If there are fewer than ``min_peers`` peers, or ``lang`` is null or missing, texts in the same
    script are used instead. If there are still too few, the nearest length buckets are pooled until
    the language, or failing that the script, has enough. A pooled script band mostly reflects the
    script's dominant language, so it is widened to cover the band of the text's own language if
    that has at least five peers. The hard limits in ``rules`` apply on their own only if all
    buckets combined have too few peers, or the text is far too short to pass.

    Null or empty text scores 0 on every metric and fails. Duplicate rows and null ids each produce
    a row. Other columns are ignored.
    """
    too_short = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    metrics = compute_text_metrics(docs, vocabularies).withColumns(
        {
            "base_failed": too_short | repetitive,
            "size_class": _length_bucket(F.col("n_words")),
        }
    )
    result = metrics = materialize(metrics)
    for group_col in ("lang", "script"):
        bands = _bands(metrics, group_col, max_stddevs, min_peers, rules)
        result = lookup_join(result, bands, [group_col, "size_class"], "left")

    def get_pooled_bands(group_col: str) -> Column:
        return F.when(
            F.col(f"{group_col}_peers") >= min_peers, F.col(f"{group_col}_bands")
        )

    def get_bucket_bands(group_col: str) -> Column:
        return F.when(F.col(f"{group_col}_one_size"), get_pooled_bands(group_col))

    preferred = F.coalesce(
        get_bucket_bands("lang"), get_bucket_bands("script"), get_pooled_bands("lang")
    )
    band = F.coalesce(preferred, get_pooled_bands("script"))
    lang_band = F.when(preferred.isNull() & band.isNotNull(), F.col("lang_bands"))
    result = result.withColumns({"band": band, "own": lang_band})

    def flag_violation(name: str) -> Column:
        rule = rules[name]
        low = F.greatest(
            F.least(f"band.{name}.low", f"own.{name}.low"), F.lit(rule.lowest)
        )
        high = F.least(
            F.greatest(f"band.{name}.high", f"own.{name}.high"), F.lit(rule.highest)
        )
        return F.when(~F.col(name).between(low, high), name)

    output_cols = [
        c for c in metrics.columns if c not in ("lang", "text_hash", "size_class")
    ]
    violations = F.array_compact(F.array(*map(flag_violation, rules)))
    result = result.select(*output_cols, violations.alias("out_of_band"))
    return result.withColumn(
        "kept", ~F.col("base_failed") & (F.size("out_of_band") == 0)
    )


def _length_bucket(n_words: Column) -> Column:
    """Bucket word counts by powers of two, as longer texts have more entropy and less variance."""
    return F.floor(F.log2(F.least(n_words + 1, F.lit(LONG_TEXT_WORDS))))


def _bands(
    metrics: DataFrame,
    group_col: str,
    max_stddevs: float,
    min_peers: int,
    rules: Mapping[str, QualityRule],
) -> DataFrame:
    """Compute each metric's ``low`` and ``high`` bounds per ``group_col`` value and length bucket.

    The result also includes the peer count and whether all peers come from that length bucket.
    """
    doublings = F.col("peer_class") - F.col("size_class")
    longer_by, shorter_by = (
        F.greatest(sign * F.avg(doublings), F.lit(0)) for sign in (1, -1)
    )

    def compute_band(name: str) -> Column:
        rule = rules[name]
        # Rounding caps the exact percentile histogram at thousands of values for any row count.
        quartiles = F.percentile(F.floor(F.col(name) * 1000) / 1000, [0.25, 0.5, 0.75])
        # Texts shorter than their peers vary more, so scale by the square root of the length ratio.
        margin = (
            max_stddevs
            * (quartiles[2] - quartiles[0])
            / IQR_PER_STDDEV
            * F.pow(2.0, longer_by / 2)
        )
        low_margin = (
            F.greatest(margin, F.lit(rule.below_median)) + rule.per_doubling * longer_by
        )
        high_margin = (
            F.greatest(margin, F.lit(rule.above_median))
            + rule.per_doubling * shorter_by
        )
        low = quartiles[1] - low_margin
        high = quartiles[1] + high_margin
        return F.struct(low.alias("low"), high.alias("high")).alias(name)

    peers = (
        metrics.where(~F.col("base_failed"))
        .select(group_col, F.col("size_class").alias("peer_class"), "text_hash", *rules)
        .distinct()
    )
    return (
        lookup_join(
            peers,
            _build_peer_groups(peers, group_col, min_peers),
            [group_col, "peer_class"],
        )
        .groupBy(group_col, "size_class")
        .agg(
            F.count("*").alias(f"{group_col}_peers"),
            F.bool_and(doublings == 0).alias(f"{group_col}_one_size"),
            F.struct(*map(compute_band, rules)).alias(f"{group_col}_bands"),
        )
        .where(F.col(f"{group_col}_peers") >= min(min_peers, QUARTILE_PEERS))
    )


def _build_peer_groups(peers: DataFrame, group_col: str, min_peers: int) -> DataFrame:
    """Pool the nearest length buckets per group and ``size_class`` until ``min_peers`` is met."""
    buckets = F.sequence(
        _length_bucket(F.lit(MIN_WORDS)), _length_bucket(F.lit(LONG_TEXT_WORDS))
    )
    distance = F.abs(F.col("peer_class") - F.col("size_class"))
    window = Window.partitionBy(group_col, "size_class")
    return (
        peers.groupBy(group_col, "peer_class")
        .agg(F.count("*").alias("peers"))
        .withColumn("size_class", F.explode(buckets))
        .withColumn(
            "enough", F.sum("peers").over(window.orderBy(distance)) >= min_peers
        )
        .withColumn("needed", F.min(F.when(F.col("enough"), distance)).over(window))
        .where(F.col("needed").isNull() | (distance <= F.col("needed")))
        .select(group_col, "peer_class", "size_class")
    )


def compute_text_metrics(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Compute the ``text_counts`` statistics and tokeniser metrics for each row's full text.

    ``chars_per_token``, ``byte_fallback_share`` (excluding whitespace) and ``token_entropy`` (in
    bits) use the SentencePiece model. ``word_chars_per_byte_token`` uses the byte-level vocabulary.
    """

    def compute_chunk_metrics(chunk: pa.RecordBatch) -> dict:
        texts = chunk["text"]
        words = Words.split(texts)
        word_ids, unique_words = arrays.numbered(words.strings())
        counts = compute_text_counts(texts, words, word_ids, unique_words)
        n_byte_tokens = _count_byte_tokens(unique_words, vocabularies.byte_level)[
            word_ids
        ]
        n_byte_tokens = np.maximum(arrays.row_sums(n_byte_tokens, words.bounds), 1)
        return {
            **{name: chunk[name] for name in ("doc_id", "lang", "text_hash")},
            **counts,
            **_compute_piece_metrics(texts, vocabularies.pieces),
            "script": detect_dominant_scripts(words, word_ids, unique_words),
            "word_chars_per_byte_token": counts["word_chars"] / n_byte_tokens,
        }

    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        lang.cast("string").alias("lang"),
        F.xxhash64("text").alias("text_hash"),
        sanitised_text(),
    )
    return map_chunks(texts, compute_chunk_metrics, METRICS_SCHEMA)


def _compute_piece_metrics(texts: pa.Array, model: PieceModel) -> dict:
    ids, offsets = arrays.from_lists(encode_texts(texts, model))
    ids, n_tokens = ids.to_numpy(), np.diff(offsets)
    divisor = np.maximum(n_tokens, 1)
    is_fallback = np.zeros(len(model.kinds), bool)
    is_fallback[model.byte_ids] = NOT_WHITESPACE
    row_token_keys, counts = np.unique(
        arrays.row_indices(offsets) << 32 | ids, return_counts=True
    )
    probs = counts / divisor[row_token_keys >> 32]
    entropy = np.bincount(row_token_keys >> 32, -probs * np.log2(probs), len(texts))
    return {
        "n_tokens": n_tokens,
        "chars_per_token": pc.utf8_length(texts).to_numpy() / divisor,
        "byte_fallback_share": arrays.row_sums(is_fallback[ids], offsets) / divisor,
        "token_entropy": entropy.astype(float),
    }


def _count_byte_tokens(words: pa.Array, vocabulary: tiktoken.Encoding) -> np.ndarray:
    """Count tokens per space-prefixed word. Only a word's first token starts with a space."""
    prefixed_bytes, _ = arrays.from_bytes(pc.binary_replace_slice(words, 0, 0, " "))
    tokens = np.array(
        vocabulary.encode_ordinary(str(prefixed_bytes, "utf-8")), np.int64
    )
    token_idx, unique_tokens = arrays.numbered(tokens)
    decoded_tokens = vocabulary.decode_tokens_bytes(unique_tokens.to_pylist())
    is_word_start = np.array([token.startswith(b" ") for token in decoded_tokens], bool)
    return np.diff(np.flatnonzero(is_word_start[token_idx]), append=len(tokens))
