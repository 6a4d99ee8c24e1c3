"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.chunks import chunked_udf
from tillroll.llm.tables import sanitised_text, unpack_row_struct
from tillroll.llm.toxicity_features import (
    EVIDENCE_TIERS,
    STEM_LENGTHS,
    STEM_MARK,
    Lexicon,
    dense_features,
    distinct_words,
)
from tillroll.llm.words import Words
from tillroll.operators.joins import union_all
from tillroll.workspace import ScratchTable, materialize

TOXICITY_THRESHOLD = 0.7
NUM_FOLDS = 4
# A learned term must be at least this many times more likely in toxic than in non-toxic text.
MIN_LIFT = 8
MAX_TERMS = 50_000
MAX_TERM_LENGTH = 40
DEDUP_SHINGLE_WORDS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity scorer. Falls back to ``base_rate`` unless trained on both classes."""

    base_rate: float
    lexicon: Lexicon | None = None
    boosters: Sequence[GBTClassificationModel] = ()
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add or overwrite ``column`` with the probability that each row's ``text`` is toxic.

        Only the text is used, without truncation. Null text is scored as an empty string.
        """
        return unpack_row_struct(self._scored(docs), **{column: F.col("score")})

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return self._scored(docs).where(F.col("score") < threshold).select("row.*")

    def _scored(self, docs: DataFrame) -> DataFrame:
        row = F.struct("*").alias("row")
        if not self.boosters:
            return docs.select(row, F.lit(self.base_rate).alias("score"))
        features_df = docs.select(row, _feature_vector(self.lexicon, F.lit(-1)))
        return self.calibration.transform(
            _with_ensemble_score(features_df, self.boosters)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    n_trees: int = 16,
    depth: int = 2,
) -> ToxicityModel:
    """Fit a lexicon, boosted trees and a calibrator from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_examples`` labelled ids are sampled by hash and split into four folds. A lexicon
    and a booster are fitted with each fold held out. The calibrator is fitted on the out-of-fold
    predictions, and new texts are scored from the boosters' mean prediction.

    Labels with a null in either column, or with no matching document, are skipped. An id with
    multiple labels is toxic if any of them is, and texts sharing an id share its label. Unless both
    classes are present, every text scores the toxic base rate, or 0 if there are no examples.
    """
    with ScratchTable(
        _select_training_examples(docs, labels, max_examples)
    ) as examples:
        counts = examples.groupBy("fold", "label").count().collect()
        base_rate = sum(n * label for _, label, n in counts) / max(
            sum(n for *_, n in counts), 1
        )
        if base_rate in (0, 1):
            return ToxicityModel(base_rate)
        lexicon = _learn_lexicon(examples)
        features_df = examples.select(
            "family", "fold", "label", _feature_vector(lexicon, F.col("fold"))
        )
        # The sample is bounded, and a single sorted partition makes training reproducible.
        features_df = materialize(features_df).orderBy(F.xxhash64("family"), "label")
        features_df = materialize(features_df.limit(max_examples))

    def fit_fold_booster(fold: int) -> GBTClassificationModel:
        has_both_classes = {row.label for row in counts if row.fold != fold} == {0, 1}
        train_df = (
            features_df.where(F.col("fold") != fold)
            if has_both_classes
            else features_df
        )
        return GBTClassifier(
            maxIter=n_trees, maxDepth=depth, maxBins=128, seed=fold
        ).fit(train_df)

    boosters = [fit_fold_booster(fold) for fold in range(NUM_FOLDS)]
    out_of_fold_predictions = union_all(
        _with_ensemble_score(features_df.where(F.col("fold") == fold), [booster])
        for fold, booster in enumerate(boosters)
    )
    return ToxicityModel(
        base_rate, lexicon, boosters, _fit_calibrator(out_of_fold_predictions)
    )


def _feature_vector(lexicon: Lexicon, fold: Column) -> Column:
    features_udf = chunked_udf(
        partial(dense_features, lexicon=lexicon), "array<double>"
    )
    return array_to_vector(features_udf(sanitised_text(), fold)).alias("features")


def _with_ensemble_score(
    features_df: DataFrame, boosters: Sequence[GBTClassificationModel]
) -> DataFrame:
    """Add ``vote``, the mean of the boosters' uncalibrated probabilities."""
    predictions = features_df.withColumn("vote", F.lit(0.0))
    for booster in boosters:
        score = F.col("vote") + vector_to_array("probability")[1] / len(boosters)
        predictions = booster.transform(predictions).select(
            *features_df.columns, score.alias("vote")
        )
    return predictions


def _fit_calibrator(predictions: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression mapping the uncalibrated ``vote`` to the observed toxicity rate."""
    regression = IsotonicRegression(featuresCol="vote", predictionCol="score")
    return regression.fit(predictions.select("vote", "label"))


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts, keeping one per near-duplicate group (``family``) and label.

    Without deduplication, every word of a frequently copied toxic text would appear toxic.
    """
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int") > 0).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", sanitised_text())
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("family", chunked_udf(_min_shingle_hash, "long")("text"))
        .groupBy(F.coalesce("family", F.xxhash64("text")).alias("family"), "label")
        .agg(F.max("text").alias("text"))
        .withColumn("fold", F.pmod("family", F.lit(NUM_FOLDS)).cast("int"))
    )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash, which near-duplicates usually share; null if it has no shingles."""
    hashes, offsets = Words.split(texts).windows(DEDUP_SHINGLE_WORDS)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, arrays.row_indices(offsets), hashes.view(np.int64))
    return pa.array(min_hashes, mask=np.diff(offsets) == 0)


def _learn_lexicon(examples: DataFrame) -> Lexicon:
    """Learn up to ``MAX_TERMS`` words and stems that are strongly overrepresented in toxic texts."""
    count_columns = {
        f"uses_{label}_{fold}": (label, fold)
        for label in (0, 1)
        for fold in range(NUM_FOLDS)
    }
    words = F.explode_outer(chunked_udf(distinct_words, "array<string>")("text"))
    word_counts = materialize(
        examples.select("label", "fold", words.alias("word"))
        .where(F.length("word").between(1, MAX_TERM_LENGTH))
        .groupBy("word")
        .agg(
            *(
                F.count_if((F.col("label") == label) & (F.col("fold") == fold)).alias(
                    name
                )
                for name, (label, fold) in count_columns.items()
            )
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in count_columns]
    totals = word_counts.agg(*sum_exprs).first()

    def compute_evidence(held_out_fold: int) -> Column:
        """Compute the log-likelihood ratio of a term's toxic rate against that of all words."""
        term_counts, class_totals = [], []
        for label in (0, 1):
            names = [
                f"uses_{label}_{fold}"
                for fold in range(NUM_FOLDS)
                if fold != held_out_fold
            ]
            term_counts.append(F.expr(" + ".join(names)))
            class_totals.append(1 + sum(totals[name] or 0 for name in names))
        log_likelihood_ratio = sum(
            F.when(
                count > 0,
                count * F.log(count / sum(term_counts) * sum(class_totals) / total),
            ).otherwise(0)
            for count, total in zip(term_counts, class_totals)
        )
        lift = (
            term_counts[1] / (term_counts[0] + 0.5) * class_totals[0] / class_totals[1]
        )
        return F.when(lift >= MIN_LIFT, log_likelihood_ratio).otherwise(0)

    def extract_stem(length: int) -> Column:
        stem = F.concat(F.substring("word", 1, length), F.lit(STEM_MARK))
        return F.when(F.length("word") >= length, stem)

    stems = map(extract_stem, STEM_LENGTHS)
    top_terms = (
        word_counts.withColumn(
            "term", F.explode(F.array_compact(F.array("word", *stems)))
        )
        .groupBy("term")
        .agg(*sum_exprs)
        .select(
            "term", F.array(*map(compute_evidence, range(NUM_FOLDS))).alias("evidence")
        )
        .where(F.array_max("evidence") >= min(EVIDENCE_TIERS.values()))
        .orderBy(F.array_max("evidence").desc(), "term")
        .limit(MAX_TERMS)
        .collect()
    )
    fold_evidence = np.array([row.evidence for row in top_terms], np.float32).reshape(
        -1, NUM_FOLDS
    )
    return Lexicon(
        [row.term for row in top_terms],
        np.column_stack([fold_evidence, fold_evidence.mean(axis=1)]),
    )
