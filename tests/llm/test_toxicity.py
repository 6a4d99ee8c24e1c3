"""Test the toxicity classifier on held-out labels. The toxic texts and insults are synthetic."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.made_up import documents, make_edge_case_documents, generate_text, table
from tests.made_up import create_df
from tillroll.llm import queries
from tillroll.llm.toxicity import fit_toxicity
from tillroll.llm.toxicity_features import FEATURES, Lexicon, dense_features

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed: int) -> str:
    insults = [
        f"zorblat{suffix}" for suffix in random.Random(seed).choices("aeiou", k=3)
    ]
    return f"{generate_text(seed, 30)} {' '.join(insults)} {generate_text(-seed, 30)}"


def fit(spark, partitions: int):
    rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 63))
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (n, 0) for n, _ in make_edge_case_documents()
    ]
    labels += [(0, 0), (1, None), (None, 1), (999_999, 1)]
    return fit_toxicity(
        documents(spark, rows + make_edge_case_documents(), partitions),
        create_df(spark, LABELS_SCHEMA, labels),
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, partitions=3)


def test_features_detect_obfuscated_and_targeted_insults():
    texts = [
        "YOU are an 1d10t!!",
        "a m.o.r.o.n wrote this long before you came",
        "you",
        "",
        None,
    ]
    empty_lexicon = Lexicon([], np.zeros((0, 1), np.float32))
    rows = dense_features(
        pa.array(texts), pa.array([-1] * 5), empty_lexicon
    ).to_pylist()
    targeted, untargeted, *_ = (dict(zip(FEATURES, row)) for row in rows)
    for name in ("insult_density", "aimed_density", "obfuscation_rate", "shouted_rate"):
        assert targeted[name] == 1 / 4
    assert (targeted["capital_rate"], targeted["punctuation_rate"]) == (3 / 15, 2 / 15)
    assert (untargeted["insult_density"], untargeted["aimed_density"]) == (1 / 8, 0)
    assert rows[3] == rows[4] == [0] * len(FEATURES)


def test_learned_stem_generalises_to_unseen_word_forms(spark, model):
    clean_row = (2, generate_text(902, 63))
    unseen_text = f"{generate_text(901, 60)} Zorblatix, z0rblatum zorblatesque!"
    docs = documents(
        spark, [(0, generate_toxic_text(900)), (1, unseen_text), clean_row]
    )
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "score"), [(*clean_row, "score")]
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = make_edge_case_documents()
    scored_rows = model.score(documents(spark, rows)).collect()
    assert_rows_equal([(row.doc_id, row.text) for row in scored_rows], rows)
    assert all(0 <= row.score < 0.7 for row in scored_rows)
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(
        {text or "" for _, text in rows}
    )


def test_fit_is_independent_of_partitioning(spark, model):
    refitted_model = fit(spark, partitions=7)
    assert refitted_model.lexicon.terms == model.lexicon.terms
    assert refitted_model.calibration.boundaries == model.calibration.boundaries


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)])
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    docs = documents(spark, [(1, "a"), (2, None)])
    scored_df = fit_toxicity(docs, create_df(spark, LABELS_SCHEMA, labels)).score(docs)
    assert_rows_equal(scored_df.select("score"), [(score,)] * 2)


def test_identical_features_with_conflicting_labels_score_one_half(spark):
    docs = documents(spark, [(1, ""), (2, None)])
    scored_df = fit_toxicity(
        docs, create_df(spark, LABELS_SCHEMA, [(1, 0), (2, 1)]), n_trees=2
    ).score(docs)
    assert_rows_equal(scored_df.select("score"), [(0.5,)] * 2)


def test_empty_input(spark, model):
    assert model.score(documents(spark, [])).isEmpty()


def test_held_out_precision_recall_and_calibration_on_sample_corpus(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = {row["doc_id"]: row["toxic"] for row in table(data_dir, "labels")}
    held_out_rows = queries.toxicity_scores(spark, data_dir).where("held_out").collect()
    labelled_rows = [
        (labels[r.doc_id], r.predicted, r.score)
        for r in held_out_rows
        if r.doc_id in labels
    ]
    y_true, y_pred, y_score = np.array(labelled_rows).T
    assert y_true[y_pred == 1].mean() > 0.95 and y_pred[y_true == 1].mean() > 0.9
    assert abs(y_score.mean() - y_true.mean()) < 0.01
