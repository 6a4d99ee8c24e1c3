"""Test substring deduplication against a brute-force search over all windows."""

import random

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.made_up import (
    documents,
    mutate_text,
    make_edge_case_documents,
    generate_text,
)
from tests.made_up import create_df
from tests.shuffles import measured_shuffles
from tillroll.llm import de_bruijn
from tillroll.llm.substring_dedup import remove_repeated_spans


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    tokenized_rows = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for i in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[i : i + window]), doc_id)
    results = []
    for doc_id, words in tokenized_rows:
        removed_positions = {
            i + offset
            for i in range(len(words) - window + 1)
            if doc_id is not None
            and first_doc_by_ngram[tuple(words[i : i + window])] < doc_id
            for offset in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), remaining_words))
    return results


def assert_matches_reference(
    spark, rows: list[tuple], window: int, partitions: int = 3
) -> None:
    deduped_rows = remove_repeated_spans(
        documents(spark, rows, partitions), window
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, (r.text or "").encode().split())
        for r in deduped_rows
    ]
    assert_rows_equal(actual, reference_substring_dedup(rows, window))
    assert all(
        sum(end - start for start, end in r.removed_spans) == r.n_removed
        for r in deduped_rows
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_duplicates_shared_passages_and_edge_cases_match_reference(spark, partitions):
    passage = generate_text(0, 55)
    base_text = generate_text(1, 300)
    texts = [
        base_text,
        base_text,
        mutate_text(base_text, 30),
        mutate_text(base_text, 17),
        f"{passage} {generate_text(2, 9)} {passage}",
    ]
    texts += [f"{generate_text(n, n)} {passage}\n{passage}" for n in range(3, 9)]
    texts += [" ".join(passage.split()[:length]) for length in (12, 13)]
    rows = [*enumerate(texts, start=-3), *make_edge_case_documents()]
    rows += [
        (2_000, generate_text(-3, 30)),
        (2_000, mutate_text(generate_text(-3, 60), 25)),
        (2**63 - 1, generate_text(-4, 20)),
    ]
    assert_matches_reference(spark, rows, 13, partitions)


@pytest.mark.parametrize("window", [1, 6])
def test_highly_branched_graph_matches_reference(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(60)]
    assert_matches_reference(
        spark, [(rng.randrange(45), text) for text in texts], window, 5
    )


def test_tag_collisions_cause_no_false_positives_or_negatives(spark, monkeypatch):
    monkeypatch.setattr(
        de_bruijn, "EDGE", np.dtype([("tag", "u1"), *de_bruijn.EDGE.descr[1:]])
    )
    rows = [
        (n, f"{generate_text(n, 150)} {generate_text(100 + n % 9, 14)}")
        for n in range(40)
    ]
    assert_matches_reference(spark, rows, 13, 8)


def test_repeated_passage_compacts_to_single_path(spark):
    docs = [(1, 0, generate_text(1, 40)), (2, 0, f"a b c {generate_text(1, 40)} d")]
    docs = create_df(spark, "doc_id long, variant long, text string", docs)
    paths_df = de_bruijn.compact_paths(
        de_bruijn.find_repeated_edges(docs.repartitionByRange(2, "doc_id"), 13)
    )
    assert_rows_equal(
        paths_df.select("doc_id", "source_id", "shift", "start", "end"),
        [(2, 1, -3, 3, 31)],
    )


def test_preserves_remaining_whitespace_and_input_columns(spark):
    docs = documents(spark, [(1, "b c d"), (2, " a\tb  c d\ne \n f"), (3, None)])
    deduped_df = remove_repeated_spans(docs, window=3)
    assert deduped_df.columns == [*docs.columns, "n_removed", "removed_spans"]
    assert_rows_equal(
        deduped_df.select("text", "variant"),
        [(t, "variant") for t in ("b c d", " a\te \n f", None)],
    )


def test_large_duplicate_group_shuffles_paths_not_windows(spark):
    docs = documents(
        spark, [(n, generate_text(0, 200)) for n in range(2_000)]
    ).checkpoint()
    with measured_shuffles(spark) as shuffles:
        counts = remove_repeated_spans(docs).groupBy("n_removed").count().collect()
    assert_rows_equal(counts, [(0, 1), (200, 1_999)])
    assert max(shuffles.written) < 3 * 2_000


def test_span_removal_does_not_shuffle_unchanged_documents(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = documents(
        spark, [(n, generate_text(n % 1_990, 20)) for n in range(2_000)]
    ).checkpoint()
    deduped_df = remove_repeated_spans(docs)
    with measured_shuffles(spark) as shuffles:
        counts = deduped_df.groupBy("n_words", "n_removed").count().collect()
    assert_rows_equal(counts, [(20, 0, 1_990), (20, 20, 10)])
    assert sum(shuffles.written) < 200


def test_empty_input(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()
