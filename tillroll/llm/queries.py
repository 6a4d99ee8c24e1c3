"""Jobs that run corpus operators on a directory of tables and report one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    chat_template,
    decontamination,
    language_id,
    licenses,
    pieces,
    quality,
    simhash,
    substring_dedup,
    toxicity,
)
from tillroll.llm.license_templates import KEY_PHRASES, NOTICES
from tillroll.llm.piece_model import load_piece_model
from tillroll.llm.tables import read_corpus_table, vocabulary_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``doc_id``, cast to string, hashes to ``fold`` by CRC-32; false for null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans seen in earlier documents; report word counts and a digest of the remainder."""
    deduped = substring_dedup.remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalised = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    digest = F.sha2(F.trim(normalised), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, with a summary of exact key phrase (``base``) matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    base_hits = F.filter(
        "matches", lambda m: (m["template"] < len(KEY_PHRASES)) & (m["similarity"] == 1)
    )
    return licenses.scan_licenses(docs, KEY_PHRASES + NOTICES).select(
        "doc_id",
        "n_words",
        F.size(base_hits).cast("long").alias("n_base"),
        F.array_min(base_hits["start"]).alias("first_word"),
        F.array_max(base_hits["start"]).alias("last_word"),
        F.concat_ws(",", F.sort_array(F.array_distinct(base_hits["label"]))).alias(
            "base_labels"
        ),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict toxicity probability per document, with a third of labels ``held_out`` for tests."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_toxicity_training_labels(spark, data_dir))
    predicted = (
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return model.score(docs).select(
        "doc_id", _in_fold(3, 1).alias("held_out"), "score", predicted
    )


def read_toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels, excluding the held-out fold."""
    return read_corpus_table(spark, data_dir, "labels").where(~_in_fold(3, 1))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def compute_conversation_digests(parts: DataFrame) -> DataFrame:
    """Parse the formatted parts of each conversation and compute counts and digests.

    SHA-256 digests of parts cannot be combined, so unlike formatting, this audit needs each
    conversation's full text in one row. Only parts that are not ``whole`` are shuffled.
    """
    turns = chat_template.parse_turns(F.col("formatted"))
    turn_text = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    parsed = parts.withColumn("turns", turns).select(
        "conv_id",
        "part",
        "whole",
        F.size("turns").alias("n_turns"),
        F.length("formatted").alias("formatted_chars"),
        turn_text.alias("said"),
        chat_template.extract_loss_span_texts(
            F.col("formatted"), F.col("loss_spans")
        ).alias("loss"),
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "said", "loss")))
    reassembled = (
        parsed.where(~F.col("whole"))
        .groupBy("conv_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
            *(F.flatten(sorted_parts[name]).alias(name) for name in ("said", "loss")),
        )
    )
    conversations = reassembled.unionByName(parsed.where("whole").drop("part", "whole"))
    turn_text, loss_text = (F.array_join(name, "") for name in ("said", "loss"))
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(turn_text, 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    model = load_piece_model(vocabulary_path(PIECE_MODEL_FILE))
    encoded = pieces.round_trip(read_corpus_table(spark, data_dir, "documents"), model)
    return encoded.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return expressions for the token count and the digests of ``ids`` and ``decoded``."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, quality filter result and tokeniser metrics."""
    vocabularies = quality.Vocabularies(
        load_piece_model(vocabulary_path(PIECE_MODEL_FILE)),
        quality.load_byte_vocabulary(vocabulary_path(BYTE_VOCABULARY_FILE)),
    )
    result = quality.evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"), vocabularies
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    metric_cols = ["script", "n_tokens", *quality.QUALITY_RULES]
    violations = F.concat_ws(",", "out_of_band").alias("out_of_band")
    return result.select(
        "doc_id", *count_cols, "base_failed", "kept", *metric_cols, violations
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing an exact or edited benchmark item and report the best match."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, items)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of them; the rest are ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = language_id.fit_language_profiles(docs.where(~held_out)).identify(
        docs
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
