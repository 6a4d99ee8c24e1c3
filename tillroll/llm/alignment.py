"""Smith-Waterman local alignment of two sequences of words."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment ``score`` and its ``start:end`` span in the passage."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment of ``query`` with ``passage``.

    The start is found with a reverse pass from the end, so only one row of scores is kept in memory.
    """
    score, query_end, passage_end = _find_best_cell(query, passage)
    _, _, length = _find_best_cell(query[:query_end][::-1], passage[:passage_end][::-1])
    return Alignment(score, passage_end - length, passage_end)


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the highest score and the query and passage end offsets where it first occurs."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    scores = np.zeros(len(passage) + 1, np.int64)
    best_cell = (0, 0, 0)
    for query_end, word in enumerate(query, start=1):
        diagonal_scores = scores[:-1] + np.where(passage == word, MATCH, MISMATCH)
        scores[1:] = np.maximum(np.maximum(diagonal_scores, scores[1:] + GAP), 0)
        # Horizontal gaps depend on the previous cell; a cumulative maximum vectorizes the recurrence.
        scores = np.maximum.accumulate(scores - gap_penalties) + gap_penalties
        passage_end = int(scores.argmax())
        if scores[passage_end] > best_cell[0]:
            best_cell = (int(scores[passage_end]), query_end, passage_end)
    return best_cell
