"""Test quality filtering, and check its metrics against plain Python and reference tokenisers."""

import re
from collections import Counter
from math import log2

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.made_up import documents, make_edge_case_documents, generate_text, table
from tests.llm.test_pieces import REFERENCE_TOKENIZER, MODEL
from tests.made_up import create_df
from tillroll.llm import quality, queries
from tillroll.llm.tables import vocabulary_path

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LATIN_TO_CYRILLIC = str.maketrans("abdefghiklmnoprstuvwéñ", "абдефгхиклмнопрстувшэж")


@pytest.fixture(scope="module")
def vocabularies():
    path = vocabulary_path(queries.BYTE_VOCABULARY_FILE)
    return quality.Vocabularies(MODEL, quality.load_byte_vocabulary(path))


def reference_metrics(text: str, byte_tokenizer) -> tuple:
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    ids = REFERENCE_TOKENIZER.encode(text)
    n_fallbacks = sum(
        REFERENCE_TOKENIZER.is_byte(token_id) and not bytes([token_id - 3]).isspace()
        for token_id in ids
    )
    n_byte_tokens = sum(
        len(byte_tokenizer.encode_ordinary(f" {word}")) for word in words
    )
    return (
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(text) / max(len(ids), 1),
        len("".join(words)) / max(n_byte_tokens, 1),
        n_fallbacks / max(len(ids), 1),
        sum((n / len(ids) * log2(len(ids) / n) for n in Counter(ids).values()), 0.0),
    )


def test_metrics_match_reference_on_edge_cases(spark, vocabularies):
    rows = [
        (0, "a b c x a b c\n \nsame\n \nsame\nsame\r\nsame"),
        (1, "a a a a <#> a|b"),
        *make_edge_case_documents(),
    ]
    quality_df = quality.evaluate_quality(documents(spark, rows), vocabularies)
    expected = [
        (n, *reference_metrics(text or "", vocabularies.byte_level)) for n, text in rows
    ]
    assert_rows_equal(
        quality_df.select("doc_id", *COUNT_COLUMNS, *quality.QUALITY_RULES), expected
    )


def test_base_rule_rejects_texts_under_fifty_words_or_over_half_repeated(
    spark, vocabularies
):
    half_repeated = (
        f"{generate_text(0, 25)} {generate_text(1, 50)} {generate_text(0, 25)}"
    )
    texts = [
        generate_text(0, 49),
        generate_text(0, 50),
        half_repeated,
        f"{generate_text(0, 25)} {generate_text(1, 49)} {generate_text(0, 25)}",
    ]
    quality_df = quality.evaluate_quality(
        documents(spark, list(enumerate(texts))), vocabularies
    )
    expected = [
        (n, failed, not failed) for n, failed in enumerate([True, False, False, True])
    ]
    assert_rows_equal(quality_df.select("doc_id", "base_failed", "kept"), expected)


def test_uses_language_bands_with_fallback_to_script(spark, vocabularies):
    def generate_cyrillic_text(seed: int) -> str:
        return generate_text(seed, 80).translate(LATIN_TO_CYRILLIC)

    rows = [(0, generate_text(n, 80), "latin") for n in range(40)] + [
        (0, generate_cyrillic_text(n), "other") for n in range(40)
    ]
    rows += [(0, generate_cyrillic_text(50), None), (0, generate_text(50, 80), "rare")]
    # Deliberately corrupted: text decoded with the wrong encoding, and emoji-heavy text.
    mojibake = generate_cyrillic_text(51).encode().decode("latin-1")
    rows += [(1, mojibake, "other")] * 100 + [
        (2, generate_text(52, 80).replace(" ", "🦩 "), None)
    ]
    docs = create_df(spark, "doc_id long, text string, lang string", rows)
    quality_df = quality.evaluate_quality(docs, vocabularies)
    assert_rows_equal(
        quality_df.select("doc_id", "kept").distinct(),
        [(0, True), (1, False), (2, False)],
    )
    assert "byte_fallback_share" in quality_df.where("doc_id = 2").first().out_of_band
    assert_rows_equal(
        quality_df.where("kept").groupBy("script").count(),
        [("Latin", 41), ("Cyrillic", 41)],
    )


@pytest.mark.parametrize("lang", ["latin", None])
def test_pools_sparse_length_buckets_with_nearest_buckets(spark, vocabularies, lang):
    rows = [(0, generate_text(n, (55, 80, 160)[n % 3]), lang) for n in range(36)]
    rows += [
        (0, generate_text(40, 3_000), lang),
        (0, generate_text(41, 80).translate(LATIN_TO_CYRILLIC), "rare"),
    ]
    # Synthetic emoji-heavy texts: one of typical length and one length outlier.
    rows += [
        (n_words, generate_text(50, n_words).replace(" ", "🦩 "), lang)
        for n_words in (80, 1_500)
    ]
    docs = create_df(spark, "doc_id long, text string, lang string", rows)
    verdicts_df = (
        quality.evaluate_quality(docs, vocabularies).select("doc_id", "kept").distinct()
    )
    assert_rows_equal(verdicts_df, [(0, True), (80, False), (1_500, False)])


def test_short_text_among_long_texts_is_not_rejected_for_length(spark, vocabularies):
    rows = [(0, generate_text(n, 2_100)) for n in range(30)] + [
        (1, generate_text(n, 50)) for n in range(30, 50)
    ]
    # Synthetic emoji-heavy text.
    rows += [(2, generate_text(50, 50).replace(" ", "🦩 "))]
    quality_df = quality.evaluate_quality(documents(spark, rows), vocabularies)
    assert_rows_equal(
        quality_df.select("doc_id", "kept").distinct(),
        [(0, True), (1, True), (2, False)],
    )


def test_pooled_script_bands_do_not_penalise_low_resource_language(spark, vocabularies):
    accent_map = str.maketrans("aeiou", "ǟḝȉȭǖ")
    rows = [(0, generate_text(n, 80), "main") for n in range(40)]
    rows += [
        (1, generate_text(n, 160).translate(accent_map), "small") for n in range(8)
    ]
    # Synthetic emoji-heavy text.
    rows += [
        (2, generate_text(50, 160).replace(" ", "🦩🦩🦩 "), lang)
        for lang in ("small", "single")
    ]
    docs = create_df(spark, "doc_id long, text string, lang string", rows)
    verdicts_df = (
        quality.evaluate_quality(docs, vocabularies).select("doc_id", "kept").distinct()
    )
    assert_rows_equal(verdicts_df, [(0, True), (1, True), (2, False)])


def test_bands_reject_low_quality_sample_documents_missed_by_base_rule(spark, shop_dir):
    labels = {row["doc_id"]: row["quality"] for row in table(shop_dir, "labels")}
    base_passed_rows = (
        queries.quality_verdicts(spark, shop_dir).where("NOT base_failed").collect()
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept)
        for row in base_passed_rows
        if row.doc_id in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 2 * confusion_matrix[0, True]


def test_empty_input(spark, vocabularies):
    assert quality.evaluate_quality(documents(spark, []), vocabularies).isEmpty()
