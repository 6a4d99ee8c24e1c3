"""Vectorised byte-pair encoding (BPE) merges for batches of words stored as flat symbol arrays."""

import heapq

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets
from tillroll.llm.piece_model import NO_MERGE, PieceModel

# The vectorised path needs one round per merge, so its cost is quadratic in word length.
MAX_VECTORISED_WORD_LENGTH = 512


def apply_bpe_merges(
    symbols: np.ndarray, offsets: np.ndarray, model: PieceModel
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges until no mergeable pairs remain; return the token ids and per-word offsets.

    Within each word, the lowest-ranked pair is merged first, with ties going to the leftmost pair.
    """
    lengths = np.diff(offsets)
    is_long = lengths > MAX_VECTORISED_WORD_LENGTH
    ids = np.full(len(symbols), -1, np.int32)
    short_word_mask = np.repeat(~is_long, lengths)
    ids[short_word_mask] = _merge_in_rounds(
        symbols[short_word_mask], lengths[~is_long], model
    )
    for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
        ids[start:end] = _merge_long_word(symbols[start:end], model)
    return ids[ids >= 0], lengths_to_offsets(ids >= 0)[offsets]


def _merge_in_rounds(
    symbols: np.ndarray, lengths: np.ndarray, model: PieceModel
) -> np.ndarray:
    """Return each final token id at its first symbol's position, and -1 at merged positions.

    Each round finds every word's best pair with one segmented minimum and merges those pairs. The
    arrays are then compacted by dropping consumed symbols and finished words.
    """
    ids = np.full(len(symbols), -1, np.int32)
    positions = np.arange(len(symbols), dtype=np.int32)
    pair_ids = model.merged(symbols, np.roll(symbols, -1))
    while len(symbols):
        offsets = lengths_to_offsets(lengths)
        pair_ids[offsets[1:] - 1] = -1
        rank_index_keys = model.ranks[pair_ids].astype(np.int64) << 32 | np.arange(
            len(symbols)
        )
        best_keys = np.minimum.reduceat(rank_index_keys, offsets[:-1])
        has_merge = best_keys >> 32 != NO_MERGE
        left = best_keys[has_merge] & 0xFFFFFFFF
        symbols[left] = pair_ids[left]

        is_active = np.repeat(has_merge, lengths)
        ids[positions[~is_active]] = symbols[~is_active]
        is_active[left + 1] = False
        symbols = symbols[is_active]
        pair_ids = pair_ids[is_active]
        positions = positions[is_active]
        lengths = lengths[has_merge] - 1
        merged_idx = left - offsets[:-1][has_merge] + lengths_to_offsets(lengths)[:-1]
        for idx in (merged_idx - 1, merged_idx):
            pair_ids[idx] = model.merged(
                symbols[idx], symbols.take(idx + 1, mode="clip")
            )
    return ids


def _merge_long_word(symbols: np.ndarray, model: PieceModel) -> list[int]:
    """Merge a single word using a heap of pairs. The result matches ``_merge_in_rounds``."""
    ids, size = symbols.tolist(), len(symbols)
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    pair_ids = [*model.merged(symbols[:-1], symbols[1:]).tolist(), -1]
    heap = [
        (int(model.ranks[piece]), i, piece)
        for i, piece in enumerate(pair_ids)
        if piece >= 0
    ]
    heapq.heapify(heap)
    while heap:
        _, left, piece = heapq.heappop(heap)
        if pair_ids[left] != piece:
            continue
        right = next_pos[left]
        ids[left], ids[right], pair_ids[left], pair_ids[right] = piece, -1, -1, -1
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for pos in (prev_pos[left], left):
            if pos >= 0 and next_pos[pos] < size:
                piece = pair_ids[pos] = int(model.merged(ids[pos], ids[next_pos[pos]]))
                if piece >= 0:
                    heapq.heappush(heap, (int(model.ranks[piece]), pos, piece))
    return ids
