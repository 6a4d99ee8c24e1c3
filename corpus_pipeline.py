"""From raw documents to token ids, in five stages that each store their result as Parquet.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents``, the toxicity ``labels`` and the decontamination ``benchmark``.
Every stage takes the Spark session, the previous stage's output, and that directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, pieces, simhash, substring_dedup, toxicity
from tillroll.llm.piece_model import load_piece_model
from tillroll.llm.queries import (
    PIECE_MODEL_FILE,
    token_digests,
    read_toxicity_training_labels,
)
from tillroll.llm.tables import read_corpus_table, unpack_row_struct, vocabulary_path
from tillroll.sources.tables import store_table
from tillroll.workspace import new_scratch_path, releasing_shuffles


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    return toxicity.fit_toxicity(
        training_docs, read_toxicity_training_labels(spark, sf_dir)
    ).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the first of each group of exact or near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur in earlier documents, and drop documents that lose every word."""
    row_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    deduplicated = substring_dedup.remove_repeated_spans(
        docs.select("doc_id", "text", row_struct)
    )
    filtered = deduplicated.where(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unpack_row_struct(filtered, text=F.col("text"), n_chars=n_chars)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and decoded text."""
    encoded = pieces.round_trip(
        docs, load_piece_model(vocabulary_path(PIECE_MODEL_FILE))
    )
    return encoded.select("doc_id", *token_digests(), "ids")


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written under its name in ``output_dir``, which defaults to a new shared
    scratch directory. Null or empty texts, null or duplicate ids and extra columns are handled as
    documented by each operator: all texts without words form one duplicate group, and empty input
    produces an empty result.
    """
    output_root = output_dir or new_scratch_path(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        result = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            docs = store_table(result, f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables")
    parser.add_argument("output")
    arguments = parser.parse_args()
    with SparkSession.builder.appName("corpus pipeline").getOrCreate() as session:
        run(session, arguments.tables, arguments.output)
