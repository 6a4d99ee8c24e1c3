"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a random bipolar vector. An n-gram binds (multiplies) its letter vectors, each
rotated by its position. A text's profile bundles (sums) its n-gram vectors, and a language's
prototype bundles those of all its labelled texts. Each text is assigned the language with the
highest cosine similarity.

An n-gram is weighted by the square root of its count, so that repeated words and duplicated texts
do not dominate a profile. All sums are integers and therefore independent of row order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.chunks import map_chunks
from tillroll.llm.tables import sanitised_text
from tillroll.workspace import materialize

UNDETERMINED = "und"
SPACE = ord(" ")
# A trigram is packed into one long as three 21-bit code points.
LETTER_SHIFTS = (42, 21, 0)
LETTER_MASK = (1 << 21) - 1
# Maximum number of bits that can be summed in a uint8 without overflow.
BLOCK_ROWS = 255


class LetterVectors:
    """Rotated vectors for the letters in the given trigrams, packed as one bit per sign."""

    def __init__(self, trigrams: np.ndarray, dimensions: int):
        is_present = np.zeros(LETTER_MASK + 1, bool)
        for shift in LETTER_SHIFTS:
            is_present[trigrams >> shift & LETTER_MASK] = True
        letters = np.flatnonzero(is_present)
        self._row = np.zeros(letters.max(initial=0) + 1, np.intp)
        self._row[letters] = np.arange(len(letters))
        random_bits = arrays.mix64(letters[:, None] << 32 | np.arange(dimensions // 64))
        signs = np.unpackbits(random_bits.view(np.uint8), axis=1)
        self._rotated = [
            np.packbits(np.roll(signs, offset, axis=1), axis=1) for offset in (2, 1, 0)
        ]
        self._dimensions = dimensions

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each trigram's packed vector. XOR on bits is equivalent to multiplying signs."""
        first, second, third = (
            vectors.take(self._row[trigrams >> shift & LETTER_MASK], axis=0)
            for vectors, shift in zip(self._rotated, LETTER_SHIFTS)
        )
        return first ^ second ^ third

    def bundle(self, trigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum the trigram vectors, weighting each by the rounded square root of its count."""
        weights = np.rint(np.sqrt(counts)).astype(np.int64)
        order = np.argsort(weights)
        negative_sums = np.zeros(self._dimensions, np.int64)
        for block_start in range(0, len(order), BLOCK_ROWS):
            block = order[block_start : block_start + BLOCK_ROWS]
            bits = np.unpackbits(self.bind(trigrams[block]), axis=1)
            block_weights = weights[block]
            boundaries = np.flatnonzero(block_weights[1:] != block_weights[:-1]) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(block)]):
                negative_sums += block_weights[start] * np.add.reduce(
                    bits[start:end], axis=0, dtype=np.uint8
                )
        return weights.sum() - 2 * negative_sums


def extract_letter_trigrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's lowercase trigrams, collapsing consecutive non-letters into one space."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    codes, bounds = arrays.to_code_points(padded)
    distinct_codes = np.flatnonzero(np.bincount(codes))
    letter_or_space = np.full(distinct_codes[-1] + 1, SPACE, np.int64)
    letters = [code for code in distinct_codes.tolist() if chr(code).isalpha()]
    letter_or_space[letters] = letters
    codes = letter_or_space[codes]
    keep_mask = (codes != SPACE) | (np.roll(codes, 1) != SPACE)
    keep_mask[bounds[:-1]] = True
    codes, bounds = codes[keep_mask], arrays.lengths_to_offsets(keep_mask)[bounds]
    trigrams = (
        codes[:-2] << LETTER_SHIFTS[0] | codes[1:-1] << LETTER_SHIFTS[1] | codes[2:]
    )
    return (
        trigrams[start : max(start, end - 2)]
        for start, end in pairwise(bounds.tolist())
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned ``languages`` in alphabetical order, with one row of ``prototypes`` for each."""

    languages: list[str]
    prototypes: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` (cosine similarity clipped at 0) per row.

        Predictions use the full ``text`` and no other column. A text that is null or has no letters
        gets ``und`` and 0, as does every text if no language was learned. Ties go to the first
        language alphabetically. Duplicate rows and null ids each produce a row.
        """
        texts = docs.select(F.col("doc_id").cast("long"), sanitised_text())
        schema = "doc_id long, lang_pred string, score double"
        return map_chunks(texts, self._identify_chunk, schema)

    def _identify_chunk(self, chunk: pa.RecordBatch) -> dict:
        trigram_counts = [
            np.unique(ngrams, return_counts=True)
            for ngrams in extract_letter_trigrams(chunk["text"])
        ]
        trigrams = np.concatenate([distinct for distinct, _ in trigram_counts])
        vectors = LetterVectors(trigrams, self.prototypes.shape[1])
        norms = np.linalg.norm(self.prototypes, axis=1)
        languages = [UNDETERMINED] * len(chunk)
        scores = np.zeros(len(chunk))
        for row_idx, (distinct, counts) in enumerate(trigram_counts):
            if len(distinct) and self.languages:
                profile = vectors.bundle(distinct, counts).astype(float)
                cosines = self.prototypes @ profile / (norms * np.linalg.norm(profile))
                languages[row_idx], scores[row_idx] = (
                    self.languages[cosines.argmax()],
                    cosines.max(),
                )
        return {
            "doc_id": chunk["doc_id"],
            "lang_pred": languages,
            "score": scores.clip(0, 1),
        }


def fit_language_profiles(
    docs: DataFrame, dimensions: int = 2048, max_languages: int = 2000
) -> LanguageProfiles:
    """Fit a prototype for each ``lang`` whose texts contain a letter, using all labelled rows.

    Only the prototypes are collected to the driver. Raises ``ValueError`` if there are more than
    ``max_languages`` of them.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("the dimensions must be a multiple of 64")

    def bundle_chunk(chunk: pa.RecordBatch) -> dict:
        lang_ids, languages = arrays.numbered(chunk["lang"])
        trigrams = chunk["trigram"].to_numpy()
        counts = chunk["count"].to_numpy()
        vectors = LetterVectors(trigrams, dimensions)
        masks = (lang_ids == lang_id for lang_id in range(len(languages)))
        return {
            "lang": languages,
            "part": [vectors.bundle(trigrams[mask], counts[mask]) for mask in masks],
        }

    labelled = docs.select(F.col("lang").cast("string"), sanitised_text()).dropna(
        subset="lang"
    )
    counts = (
        map_chunks(labelled, _count_trigrams, "lang string, trigram long, count long")
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
    )
    prototypes = materialize(
        map_chunks(
            counts, bundle_chunk, "lang string, part array<long>", sized_by="lang"
        )
        .select("lang", F.posexplode("part").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"].alias(
                "vector"
            )
        )
    )
    if prototypes.count() > max_languages:
        raise ValueError(f"the column lang names more than {max_languages} languages")
    prototype_rows = sorted(prototypes.collect())
    vectors = np.array([row.vector for row in prototype_rows], float).reshape(
        -1, dimensions
    )
    return LanguageProfiles([row.lang for row in prototype_rows], vectors)


def _count_trigrams(chunk: pa.RecordBatch) -> dict:
    lang_ids, languages = arrays.numbered(chunk["lang"])
    trigrams_by_lang = [[] for _ in languages]
    for lang_id, trigrams in zip(lang_ids, extract_letter_trigrams(chunk["text"])):
        trigrams_by_lang[lang_id].append(trigrams)
    counts_by_lang = [
        pc.value_counts(np.concatenate(group)) for group in trigrams_by_lang
    ]
    distinct_trigrams, counts = pa.concat_arrays(counts_by_lang).flatten()
    output_lang_ids = arrays.row_indices(
        arrays.lengths_to_offsets([len(group) for group in counts_by_lang])
    )
    return {
        "lang": languages.take(output_lang_ids),
        "trigram": distinct_trigrams,
        "count": counts,
    }
