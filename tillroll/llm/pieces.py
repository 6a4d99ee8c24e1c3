"""SentencePiece encoding and decoding that matches the output of the reference library.

Rows are processed independently, so there is no shuffle and no risk of key skew.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.chunks import chunked_udf, map_chunks
from tillroll.llm.merge_rounds import apply_bpe_merges
from tillroll.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)
from tillroll.llm.tables import sanitised_text

SPACE = ord(" ")


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenise each row's full ``text`` into ``ids``, replacing any existing column of that name.

    No BOS or EOS tokens are added. Null or empty text produces an empty list.
    """
    encoder = chunked_udf(partial(encode_texts, model=model), "array<int>")
    return docs.withColumn("ids", encoder(sanitised_text()))


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, replacing any existing column of that name.

    A null list decodes to an empty string. Control tokens produce no text, invalid UTF-8 bytes
    become U+FFFD, and null or out-of-vocabulary ids decode as the unknown piece.
    """
    return df.withColumn(
        "text", chunked_udf(partial(decode_ids, model=model), "string")("ids")
    )


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``ids`` and the ``decoded`` text.

    Each input row produces one output row, including duplicates and rows with null ids. Null text
    is treated as empty, and other columns are ignored.
    """

    def encode_and_decode(chunk: pa.RecordBatch) -> dict:
        ids = encode_texts(chunk["text"], model)
        return {
            "doc_id": chunk["doc_id"],
            "ids": ids,
            "decoded": decode_ids(ids, model),
        }

    texts = docs.select(F.col("doc_id").cast("long"), sanitised_text())
    return map_chunks(
        texts, encode_and_decode, "doc_id long, ids array<int>, decoded string"
    )


def encode_texts(texts: pa.Array, model: PieceModel) -> pa.ListArray:
    """Encode texts as token ids. Pieces never span words, so BPE runs once per distinct word."""
    normalised = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
    if model.adds_space:
        normalised = pc.if_else(
            pc.equal(normalised, ""), "", pc.binary_replace_slice(normalised, 0, 0, " ")
        )
    data, text_offsets = arrays.from_bytes(normalised)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    word_ids, unique_words = arrays.numbered(
        arrays.to_bytes(data, word_offsets).view(pa.string())
    )
    word_tokens = arrays.to_lists(
        *apply_bpe_merges(*_to_symbol_ids(unique_words, model), model)
    )
    ids, id_offsets = arrays.from_lists(word_tokens.take(word_ids))
    return arrays.to_lists(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])


def _to_symbol_ids(words: pa.Array, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Return one id per character (per byte if out of vocabulary), and per-word offsets."""
    data, byte_offsets = arrays.from_bytes(words)
    char_ids = model.character_ids.take(arrays.to_code_points(words)[0], mode="clip")
    is_char_start = data & 0xC0 != 0x80
    char_ids = char_ids[np.cumsum(is_char_start) - 1]
    keep_mask = is_char_start | (char_ids < 0)
    symbols = np.where(char_ids < 0, model.byte_ids[data], char_ids)
    return symbols[keep_mask], arrays.lengths_to_offsets(keep_mask)[byte_offsets]


def decode_ids(lists: pa.Array, model: PieceModel) -> pa.StringArray:
    """Decode each list of token ids into text."""
    values, offsets = arrays.from_lists(lists)
    ids = values.fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(model.kinds)), ids, np.argmax(model.kinds == UNKNOWN)
    )
    kinds = model.kinds[ids]
    ids[_find_invalid_utf8_bytes(ids, kinds == BYTE, offsets, model)] = len(
        model.surfaces
    )
    surfaces = pa.array([*model.surfaces, "�".encode()], pa.binary())
    data, piece_offsets = arrays.from_bytes(surfaces.take(ids))
    texts = arrays.to_bytes(data, piece_offsets[offsets]).view(pa.string())
    if not model.adds_space:
        return texts
    content_idx = np.append(np.flatnonzero(kinds != CONTROL), len(ids))
    first_kind = np.append(kinds, CONTROL)[
        content_idx[np.searchsorted(content_idx, offsets[:-1])]
    ]
    has_added_space = pc.and_(pc.starts_with(texts, " "), first_kind == NORMAL)
    return pc.if_else(has_added_space, pc.utf8_replace_slice(texts, 0, 1, ""), texts)


def _find_invalid_utf8_bytes(
    ids: np.ndarray, is_byte: np.ndarray, offsets: np.ndarray, model: PieceModel
) -> np.ndarray:
    """Return positions of byte pieces that do not form valid UTF-8 with adjacent byte pieces."""
    positions = np.flatnonzero(is_byte)
    id_to_byte = np.zeros(len(model.kinds), np.uint8)
    id_to_byte[model.byte_ids] = np.arange(256)
    # Prefix each run of bytes with a zero byte so a UTF-8 sequence cannot span two runs.
    is_run_start = (np.diff(positions, prepend=-2) > 1) | np.isin(positions, offsets)
    buffer_idx = np.arange(len(positions)) + np.cumsum(is_run_start)
    buffer = np.zeros(len(positions) + is_run_start.sum(), np.uint8)
    buffer[buffer_idx] = id_to_byte[ids[positions]]
    sanitised = str(buffer, "utf-8", "surrogateescape").encode("utf-8", "replace")
    return positions[
        np.frombuffer(sanitised, np.uint8)[buffer_idx] != buffer[buffer_idx]
    ]
