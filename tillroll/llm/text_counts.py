"""Vectorised exact counts of symbols, repetition and scripts for batches of texts.

The functions take dictionary-encoded words: word j is ``vocabulary[word_ids[j]]``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm import arrays
from tillroll.llm.words import Words, coverage_mask

# Characters that indicate markup, tables and spam.
SYMBOLS = b"#*$%&|<>"
# Unicode names of the most widely used scripts.
SCRIPTS = (
    "Latin Cyrillic Greek Arabic Hebrew Devanagari Bengali Tamil Thai Han Hiragana Katakana Hangul"
).split()
OTHER_SCRIPT = "Other"
REPEAT_NGRAM_SIZE = 3


def compute_text_counts(
    texts: pa.Array, words: Words, word_ids: np.ndarray, vocabulary: pa.Array
) -> dict:
    """Count the words, word code points, symbols, duplicate lines and repeated words in each text.

    A duplicate line is a non-blank line equal to an earlier line. A repeated word is part of a
    trigram that occurs more than once in the text, including its first occurrence.
    """
    data, byte_offsets = arrays.from_bytes(vocabulary)
    symbol_counts = arrays.row_sums(np.isin(data, list(SYMBOLS)), byte_offsets)
    return {
        "n_words": words.counts,
        "word_chars": arrays.row_sums(
            pc.utf8_length(vocabulary).to_numpy()[word_ids], words.bounds
        ),
        "n_symbols": arrays.row_sums(symbol_counts[word_ids], words.bounds),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words, word_ids),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, offsets = arrays.from_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    keys = np.sort(
        (arrays.row_indices(offsets) << 32 | arrays.numbered(lines)[0])[has_word]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words, word_ids: np.ndarray) -> np.ndarray:
    """Count words in repeated n-grams by extending prefixes word by word and pruning unique ones."""
    starts, offsets = words.window_starts(REPEAT_NGRAM_SIZE)
    prefix_ids = arrays.row_indices(offsets)
    for step in range(REPEAT_NGRAM_SIZE):
        prefix_ids, _ = arrays.numbered(prefix_ids << 32 | word_ids[starts + step])
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    return arrays.row_sums(
        coverage_mask(starts, starts + REPEAT_NGRAM_SIZE, len(word_ids)), words.bounds
    )


def detect_dominant_scripts(
    words: Words, word_ids: np.ndarray, vocabulary: pa.Array
) -> pa.Array:
    """Return the script with the most characters per text, classifying words by first character."""
    initial_ids, initials = arrays.numbered(pc.utf8_slice_codeunits(vocabulary, 0, 1))
    script_ids = np.zeros(len(initials), np.int64)
    for script_id, name in enumerate(SCRIPTS, start=1):
        script_ids[
            arrays.as_numpy(pc.match_substring_regex(initials, rf"\p{{{name}}}"))
        ] = script_id
    is_letter = arrays.as_numpy(pc.utf8_is_alpha(initials))
    weights = pc.utf8_length(vocabulary).to_numpy() * is_letter[initial_ids]
    names = pa.array([OTHER_SCRIPT, *SCRIPTS])
    bin_indices = (
        arrays.row_indices(words.bounds) * len(names)
        + script_ids[initial_ids][word_ids]
    )
    char_counts = np.bincount(
        bin_indices, weights[word_ids], len(words.counts) * len(names)
    )
    return names.take(char_counts.reshape(-1, len(names)).argmax(axis=1))
