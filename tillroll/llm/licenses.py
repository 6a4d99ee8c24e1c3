"""Detect licence notices in documents by diagonal voting, using only built-in Spark functions.

Each word trigram is hashed and joined to an index of template trigrams. Each hit votes for its
diagonal: its document position minus its template offset, i.e. the implied start of the template.
An exact copy puts all its votes on one diagonal. Insertions and deletions shift later votes to a
nearby diagonal, so nearby diagonals are merged. Each candidate span is then extracted from the
document and verified against the template using word-level edit distance.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.license_templates import TEMPLATES
from tillroll.llm.tables import document_key, sanitised_text
from tillroll.operators.joins import lookup_join, prefilter_by_keys
from tillroll.workspace import materialize

NGRAM_SIZE = 3
# Java regex uses one lookup table for listed characters; testing ranges is several times slower.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = f"[^{SEPARATORS}]+"
# Templates are broadcast, so cap both their total and individual size.
MAX_LIBRARY_CHARS = 4_000_000
MAX_TEMPLATE_CHARS = 40_000
# Start of a contiguous Unicode block used to encode each template word as a single character.
FIRST_SYMBOL = 0x4E00


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.85,
    max_drift: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, licence ``matches``, ``labels`` and ``score`` for each row.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    ``templates`` are (label, text) pairs of at least three words. Each match contains the word
    range ``start:end``, the ``template`` index, its ``label`` and the ``similarity``, defined as
    1 - word edits / template words. Each exact occurrence is a separate match with similarity 1.
    ``max_drift`` is the maximum number of consecutive inserted or deleted words. ``labels`` are
    distinct and sorted, and ``score`` is the highest similarity.

    Null or empty text has no words or matches and scores 0. Duplicate rows, duplicate ids and null
    ids each produce a row with the matches for their own text. Other columns are ignored.
    """
    templates_df = _create_templates_df(docs.sparkSession, templates)
    texts = docs.select(document_key(), sanitised_text())
    diagonals = _collect_diagonal_votes(texts, templates_df)
    candidates = materialize(
        _merge_candidate_spans(diagonals, min_similarity, max_drift)
    )
    max_words = max(len(text) for _, text in templates) // 2 + 1
    doc_matches = _verify_candidates(
        texts, candidates, templates_df, max_words, min_similarity
    )
    n_words = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long")
    word_counts = texts.select("document", n_words.alias("n_words"))
    matches = F.coalesce("matches", F.array())
    return lookup_join(word_counts, doc_matches, "document", "left").select(
        "document.doc_id",
        "n_words",
        matches.alias("matches"),
        F.sort_array(F.array_distinct(matches["label"])).alias("labels"),
        F.coalesce(F.array_max(matches["similarity"]), F.lit(0.0)).alias("score"),
    )


def _words(text_col: str) -> Column:
    lowered = F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def _create_templates_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    sizes = [len(text) for _, text in templates]
    if not sizes or sum(sizes) > MAX_LIBRARY_CHARS or max(sizes) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            "there must be templates, and no more of their text than can be broadcast"
        )
    if any(len(re.findall(WORD_PATTERN, text)) < NGRAM_SIZE for _, text in templates):
        raise ValueError(f"a template needs {NGRAM_SIZE} words or more")
    labels, texts = (F.lit(list(column)) for column in zip(*templates))
    df = spark.range(1, numPartitions=1).select(
        F.posexplode(texts).alias("template", "text")
    )
    label = labels[F.col("template")]
    return df.select("template", label.alias("label"), _words("text").alias("words"))


def _extract_ngrams(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the ``position`` and hash of each ``NGRAM_SIZE``-gram in the ``words`` array."""
    # Exploding positions stays in whole-stage codegen, unlike a higher-order array function.
    max_pos = F.size("words") - NGRAM_SIZE
    position = F.explode(F.when(max_pos >= 0, F.sequence(F.lit(0), max_pos))).alias(
        "position"
    )
    ngram = F.xxhash64(
        *(F.col("words")[F.col("position") + i] for i in range(NGRAM_SIZE))
    )
    return df.select("*", position).select(*keep_cols, "position", ngram.alias("gram"))


def _collect_diagonal_votes(texts: DataFrame, templates: DataFrame) -> DataFrame:
    """Collect the matching template offsets (votes) per document, template and ``diagonal``."""
    index = _extract_ngrams(
        templates.withColumn("length", F.size("words")), "template", "length"
    )
    index = index.withColumnRenamed("position", "offset")
    hits = _extract_ngrams(
        texts.select("document", _words("text").alias("words")), "document"
    ).join(F.broadcast(index), "gram")
    diagonal = (F.col("position") - F.col("offset")).alias("diagonal")
    return hits.groupBy("document", "template", "length", diagonal).agg(
        F.collect_set("offset").alias("votes")
    )


def _merge_candidate_spans(
    diagonals: DataFrame, min_similarity: float, max_drift: int
) -> DataFrame:
    """Merge nearby diagonals into bands; return word ranges ``start:end`` that have enough votes.

    A diagonal with all possible votes is never merged, so adjacent exact copies count separately.
    Each edit removes at most ``NGRAM_SIZE`` votes, which gives the minimum vote count for a match.
    """
    possible_votes = F.col("length") - NGRAM_SIZE + 1
    partition_cols = ["document", "template", "length", "complete"]
    window = Window.partitionBy(*partition_cols).orderBy("diagonal")
    within_drift = F.col("diagonal") - F.lag("diagonal").over(window) <= max_drift
    is_band_start = F.when(within_drift & ~F.col("complete"), 0).otherwise(1)
    allowed_edits = F.floor(F.col("length") * (1 - min_similarity) + 1e-9)
    return (
        diagonals.withColumn("complete", F.size("votes") == possible_votes)
        .withColumn("opens_band", is_band_start)
        .withColumn("band", F.sum("opens_band").over(window))
        .groupBy(*partition_cols, "band")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("votes")))).alias(
                "n_votes"
            ),
            F.min(F.struct(F.array_min("votes"), "diagonal"))["diagonal"].alias(
                "first_diagonal"
            ),
            F.max(F.struct(F.array_max("votes"), "diagonal"))["diagonal"].alias(
                "last_diagonal"
            ),
        )
        .where(F.col("n_votes") >= possible_votes - NGRAM_SIZE * allowed_edits)
        .select(
            "document",
            "template",
            F.greatest("first_diagonal", F.lit(0)).alias("start"),
            (F.col("last_diagonal") + F.col("length")).alias("end"),
        )
        .where(F.col("end") > F.col("start"))
    )


def _verify_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    templates: DataFrame,
    max_words: int,
    min_similarity: float,
) -> DataFrame:
    """Return each document's candidates that meet ``min_similarity``, as a ``matches`` array."""
    symbols = F.lit(
        "".join(chr(FIRST_SYMBOL + index) for index in range(max_words + 1))
    )

    def score_span(span: Column) -> Column:
        def encode_words(words: Column) -> Column:
            """Encode each word as one character so ``levenshtein`` counts word-level edits."""
            indices = F.transform(
                words, lambda word: F.array_position(span["words"], word) + 1
            )
            return F.array_join(
                F.transform(indices, lambda i: F.substr(symbols, i, F.lit(1))), ""
            )

        passage = F.slice("words", span["start"] + 1, span["end"] - span["start"])
        edits = F.levenshtein(encode_words(passage), encode_words(span["words"]))
        return F.struct(
            span["start"].cast("long").alias("start"),
            F.least(span["end"], F.size("words")).cast("long").alias("end"),
            span["template"].alias("template"),
            span["label"].alias("label"),
            ((F.size(span["words"]) - edits) / F.size(span["words"])).alias(
                "similarity"
            ),
        )

    spans = (
        candidates.join(F.broadcast(templates), "template")
        .groupBy("document")
        .agg(
            F.collect_list(
                F.struct("start", "end", "template", "label", "words")
            ).alias("spans")
        )
    )
    matches = F.filter(
        F.transform("spans", score_span), lambda m: m["similarity"] >= min_similarity
    )
    return (
        prefilter_by_keys(texts, candidates, "document")
        .distinct()
        .join(spans, "document")
        .withColumn("words", _words("text"))
        .select("document", F.sort_array(F.array_distinct(matches)).alias("matches"))
    )
