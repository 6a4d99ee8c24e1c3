"""Load a SentencePiece BPE model file into lookup arrays for encoding and decoding."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np

SPACE_MARK = "▁"
NO_MERGE = np.iinfo(np.int32).max

# Field numbers and enum values from SentencePiece's protobuf schema.
MODEL_PIECE = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
TRAINER_ALGORITHM = 3
TRAINER_SPACE_AS_SUFFIX = 24
TRAINER_BYTE_FALLBACK = 35
TRAINER_UNKNOWN = 44
NORMALIZER_RULES = 2
NORMALIZER_ADDS_SPACE = 3
NORMALIZER_TRIMS = 4
NORMALIZER_MARKS_SPACE = 5
BPE_MODEL_TYPE = 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary indexed by token id, with SentencePiece's space marker replaced by a space."""

    surfaces: list[bytes]
    kinds: np.ndarray
    # Lower ranks merge first, and equal scores share a rank. Ends with a ``NO_MERGE`` sentinel.
    ranks: np.ndarray
    # Code point -> single-character piece id, or -1. The last entry covers all higher code points.
    character_ids: np.ndarray
    byte_ids: np.ndarray
    # Sorted keys of mergeable id pairs, ending with a sentinel, and the merged id for each key.
    pair_keys: np.ndarray
    pair_results: np.ndarray
    adds_space: bool

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair of ids, or -1 if the pair cannot be merged."""
        keys = np.int64(len(self.surfaces)) * left + right
        indices = self.pair_keys.searchsorted(keys)
        return np.where(self.pair_keys[indices] == keys, self.pair_results[indices], -1)


def load_piece_model(path: str) -> PieceModel:
    """Load a BPE model with byte fallback and no normalisation; raise ``ValueError`` for others."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
        for number in (MODEL_TRAINER, MODEL_NORMALIZER)
    )
    entries = [
        dict(_iter_protobuf_fields(value))
        for number, value in fields
        if number == MODEL_PIECE
    ]
    texts = [entry[PIECE_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries]
    kinds = np.array([entry.get(PIECE_KIND, NORMAL) for entry in entries], np.int8)
    ids = {text: index for index, text in enumerate(texts) if kinds[index] == NORMAL}
    _validate_model(trainer, normalizer, kinds, ids)

    surfaces = [
        text.encode() if kind == NORMAL else b"" for text, kind in zip(texts, kinds)
    ]
    byte_ids = np.zeros(256, np.int32)
    for index in np.flatnonzero(kinds == BYTE):
        surfaces[index] = bytes.fromhex(texts[index][3:5])
        byte_ids[surfaces[index][0]] = index
    for index in np.flatnonzero(kinds == UNKNOWN):
        surfaces[index] = trainer.get(TRAINER_UNKNOWN, " ⁇ ".encode())

    code_point_to_id = {
        ord(text): index for text, index in ids.items() if len(text) == 1
    }
    character_ids = np.full(max(code_point_to_id) + 2, -1, np.int32)
    character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
    scores = [
        struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0] for entry in entries
    ]
    ranks = np.append(np.unique(np.negative(scores), return_inverse=True)[1], NO_MERGE)
    pairs = sorted(
        (ids[text[:split_pos]] * len(texts) + ids[text[split_pos:]], index)
        for text, index in ids.items()
        for split_pos in range(1, len(text))
        if text[:split_pos] in ids and text[split_pos:] in ids
    )
    pair_keys, pair_results = zip(*pairs, (len(texts) ** 2, -1))
    return PieceModel(
        surfaces,
        kinds,
        ranks.astype(np.int32),
        character_ids,
        byte_ids,
        np.array(pair_keys, np.int64),
        np.array(pair_results, np.int32),
        bool(normalizer.get(NORMALIZER_ADDS_SPACE, True)),
    )


def _validate_model(
    trainer: dict, normalizer: dict, kinds: np.ndarray, ids: dict
) -> None:
    checks = {
        "is not BPE": trainer.get(TRAINER_ALGORITHM) != BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(TRAINER_BYTE_FALLBACK),
        "normalises text": normalizer.get(NORMALIZER_RULES)
        or normalizer.get(NORMALIZER_TRIMS, 1),
        "does not mark spaces before words": trainer.get(TRAINER_SPACE_AS_SUFFIX)
        or not normalizer.get(NORMALIZER_MARKS_SPACE, 1),
        "has user-defined or unused pieces": set(kinds)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "has pieces that span words": any(" " in text.lstrip(" ") for text in ids),
        "has characters without a piece": set("".join(ids)) - ids.keys(),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"unsupported SentencePiece model: it {', '.join(errors)}")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[pos] & 0x7F) << shift
        if message[pos] < 0x80:
            return value, pos + 1
        pos, shift = pos + 1, shift + 7
