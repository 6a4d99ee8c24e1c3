"""Dense feature extraction for toxicity classification."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm import arrays
from tillroll.llm.words import Words

# Common English insults, profanity and threat words. Other terms are learned from the labels.
SEED_LEXICONS = {
    "insult": "dumb dumbass fool idiot idiots imbecile jerk loser losers moron morons pathetic"
    " scum stupid ugly worthless",
    "profanity": "ass asshole bastard bitch bullshit crap damn dick fuck fucking piss shit",
    "threat": "hate kill murder punch shoot stab strangle",
}
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself you're u du dich dir dein deine tu toi vous votre tú usted ustedes"
# Maps each letter to a regex matching its leetspeak substitutes.
LEETSPEAK_PATTERNS = {
    "a": "[4@]",
    "e": "3",
    "i": "[1!]",
    "o": "0",
    "s": "[5$]",
    "t": "7",
}

# A learned term is either a whole word or a prefix followed by ``STEM_MARK``.
STEM_LENGTHS = (4, 5, 6, 7)
STEM_MARK = " *"
# Minimum log-likelihood ratio for a learned term to belong to each lexicon tier.
EVIDENCE_TIERS = {"weak": 6.0, "firm": 12.0, "certain": 24.0}
# Maximum distance in words from a pronoun for a flagged word to count as targeting someone.
PROXIMITY_WINDOW_WORDS = 4

FEATURES = (
    *(f"{lexicon}_density" for lexicon in (*SEED_LEXICONS, *EVIDENCE_TIERS)),
    "flagged_density",
    "flagged_words",
    "second_person_density",
    "aimed_density",
    "capital_rate",
    "shouted_rate",
    "punctuation_rate",
    "exclaimed_rate",
    "obfuscation_rate",
    "obfuscated_flagged_density",
    "n_words",
)


@dataclass(frozen=True)
class Lexicon:
    """Learned ``terms`` and their ``evidence``: one column per fold, plus a final mean column.

    Each fold's column is learned with that fold held out. Training features use these out-of-fold
    values, so the trees see the lexicon perform as it will on unseen texts. Features for other
    texts use the mean, which is on the same scale.
    """

    terms: list[str]
    evidence: np.ndarray

    def evidence_of(self, words: pa.Array) -> np.ndarray:
        """Return the maximum evidence over each word and its stems, for every column."""
        terms = pa.array(self.terms, pa.string())
        evidence = np.vstack(
            [self.evidence, np.zeros(self.evidence.shape[1], np.float32)]
        )
        stems = (pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS)
        forms = [
            words,
            *(pc.binary_join_element_wise(stem, STEM_MARK, "") for stem in stems),
        ]
        term_indices = [
            pc.index_in(form, terms).fill_null(-1).to_numpy() for form in forms
        ]
        matched = np.flatnonzero(np.max(term_indices, axis=0) >= 0)
        max_evidence = np.zeros((len(words), evidence.shape[1]), np.float32)
        max_evidence[matched] = np.max(
            [evidence[indices[matched]] for indices in term_indices], axis=0
        )
        return max_evidence


def normalise_tokens(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase tokens, strip surrounding punctuation and undo obfuscation.

    Returns the normalised tokens and a mask of those that were obfuscated. For example,
    ``1d10t!!`` and ``I.D.I.O.T`` both normalise to ``idiot``.
    """
    words = pc.replace_substring_regex(
        pc.utf8_lower(tokens), r"^[^\pL\pN$]+|[^\pL\pM\pN]+$", ""
    )
    is_obfuscated = pc.match_substring_regex(
        words, r"\pL[\d@$!*]|[\d$]\pL|\pL[.\-_]\pL[.\-_]\pL"
    )
    deobfuscated = pc.replace_substring_regex(
        words.filter(is_obfuscated), r"[.\-_*]", ""
    )
    for letter, pattern in LEETSPEAK_PATTERNS.items():
        deobfuscated = pc.replace_substring_regex(deobfuscated, pattern, letter)
    return pc.replace_with_mask(words, is_obfuscated, deobfuscated), arrays.as_numpy(
        is_obfuscated
    )


def distinct_words(texts: pa.Array) -> pa.ListArray:
    """Return the distinct normalised words in each text."""
    tokenised = Words.split(texts)
    token_ids, tokens = arrays.numbered(tokenised.strings())
    word_ids, words = arrays.numbered(normalise_tokens(tokens)[0])
    pairs = np.sort(
        pc.unique(arrays.row_indices(tokenised.bounds) << 32 | word_ids[token_ids])
    )
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    return arrays.to_lists(words.take(pairs & 0xFFFFFFFF), offsets)


def dense_features(texts: pa.Array, folds: pa.Array, lexicon: Lexicon) -> pa.ListArray:
    """Compute ``FEATURES`` over each full text using its fold's lexicon column (-1 for the mean)."""
    tokenised = Words.split(texts)
    token_ids, tokens = arrays.numbered(tokenised.strings())
    words, is_obfuscated = normalise_tokens(tokens)
    text_indices = arrays.row_indices(tokenised.bounds)

    def sum_per_text(per_word: np.ndarray) -> np.ndarray:
        return arrays.row_sums(per_word, tokenised.bounds)

    def density(per_word: np.ndarray) -> np.ndarray:
        return sum_per_text(per_word) / np.maximum(tokenised.counts, 1)

    def match_words(word_list: str) -> np.ndarray:
        return arrays.as_numpy(pc.is_in(words, pa.array(word_list.split())))[token_ids]

    def count_matches(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(tokens, pattern).to_numpy()[token_ids]

    evidence = lexicon.evidence_of(words)[token_ids, folds.to_numpy()[text_indices]]
    lexicon_masks = {
        name: match_words(word_list) for name, word_list in SEED_LEXICONS.items()
    }
    is_flagged = np.any(
        [*lexicon_masks.values(), evidence >= EVIDENCE_TIERS["firm"]], axis=0
    )
    lexicon_masks |= {
        tier: evidence >= threshold for tier, threshold in EVIDENCE_TIERS.items()
    }
    is_second_person = match_words(SECOND_PERSON)
    char_counts = np.maximum(
        sum_per_text(pc.utf8_length(tokens).to_numpy()[token_ids]), 1
    )
    columns = {
        f"{name}_density": density(mask) for name, mask in lexicon_masks.items()
    } | {
        "flagged_density": density(is_flagged),
        "flagged_words": sum_per_text(is_flagged),
        "second_person_density": density(is_second_person),
        "aimed_density": density(
            _filter_by_proximity(
                is_flagged, is_second_person, text_indices, tokenised.bounds
            )
        ),
        "capital_rate": sum_per_text(count_matches(r"\p{Lu}")) / char_counts,
        "shouted_rate": density(arrays.as_numpy(pc.utf8_is_upper(tokens))[token_ids]),
        "punctuation_rate": sum_per_text(count_matches(r"[\pP\pS]")) / char_counts,
        "exclaimed_rate": density(count_matches(r"[!?]+")),
        "obfuscation_rate": density(is_obfuscated[token_ids]),
        "obfuscated_flagged_density": density(is_obfuscated[token_ids] & is_flagged),
        "n_words": tokenised.counts,
    }
    matrix = np.column_stack([columns[name] for name in FEATURES])
    return arrays.to_lists(matrix.ravel(), np.arange(len(texts) + 1) * len(FEATURES))


def _filter_by_proximity(
    candidate_mask: np.ndarray,
    context_mask: np.ndarray,
    text_indices: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Flag the ``candidate_mask`` words that are near a ``context_mask`` word in the same text."""
    positions = np.flatnonzero(candidate_mask)
    starts = np.maximum(
        positions - PROXIMITY_WINDOW_WORDS, offsets[text_indices[positions]]
    )
    ends = np.minimum(
        positions + PROXIMITY_WINDOW_WORDS + 1, offsets[text_indices[positions] + 1]
    )
    context_prefix_sums = arrays.lengths_to_offsets(context_mask)
    is_near = np.zeros(len(candidate_mask), bool)
    is_near[positions] = context_prefix_sums[ends] > context_prefix_sums[starts]
    return is_near
