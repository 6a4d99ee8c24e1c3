"""Tests that the vectorized text helpers match plain Python on arbitrary input."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.chunks import chunk_slices
from tillroll.llm.words import Words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\x00é😀", max_size=40), max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_tokenization_and_word_hashes(texts):
    expected = [(text or "").encode().split() for text in texts]
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:])
    flattened = [word for tokens in expected for word in tokens]
    assert words.counts.tolist() == list(map(len, expected))
    assert [word.encode() for word in words.strings().to_pylist()] == flattened
    hashes = words.hashes().tolist()
    assert len(set(zip(flattened, hashes))) == len(set(flattened)) == len(set(hashes))


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_window_hashes_match_iff_ngrams_match(texts, width):
    tokenized = [(text or "").encode().split() for text in texts]
    ngrams = [
        tuple(tokens[i : i + width])
        for tokens in tokenized
        for i in range(len(tokens) - width + 1)
    ]
    hashes = Words.split(pa.array(texts, pa.string())).windows(width).hashes.tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_folding_lowercases_and_strips_punctuation():
    words = Words.folded(pa.array(["“Ça  VA”—très-bien, 42!"]))
    assert words.strings().to_pylist() == ["ça", "va", "très", "bien", "42"]


def test_chunks_cover_each_row_once_and_end_after_oversized_row():
    texts = pa.array(["a" * 100, None, "b" * 5_000, "", "c"])
    assert list(chunk_slices(texts, 1_000)) == [slice(0, 3), slice(3, 5)]
    assert not list(chunk_slices(texts[:0], 1_000))
