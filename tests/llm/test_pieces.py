"""Test encoding and decoding against the reference SentencePiece library."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tests.llm.made_up import documents, make_edge_case_documents, generate_text, table
from tests.made_up import create_df
from tillroll.llm import pieces, queries
from tillroll.llm.piece_model import load_piece_model
from tillroll.llm.tables import vocabulary_path

MODEL_PATH = vocabulary_path(queries.PIECE_MODEL_FILE)
MODEL = load_piece_model(MODEL_PATH)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=MODEL_PATH)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text("  ▁\r\n.-=aehnrté😀", max_size=80), max_size=6))
def test_encode_matches_reference(texts):
    actual = pieces.encode_texts(pa.array(texts, pa.string()), MODEL)
    assert actual.to_pylist() == [REFERENCE_TOKENIZER.encode(text) for text in texts]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 280) | st.integers(0, 31_999) | st.just(28_705)),
        max_size=6,
    )
)
def test_decode_matches_reference(id_sequences):
    actual = pieces.decode_ids(pa.array(id_sequences, pa.list_(pa.int32())), MODEL)
    assert actual.to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) for ids in id_sequences
    ]


def test_very_long_words_and_runs_of_spaces():
    texts = [
        " " * 20_001,
        "a" * 20_001,
        generate_text(0, 3_000).replace(" ", ""),
        "日本語😀" * 3_000,
    ]
    texts += [" " * length + "x" for length in (15, 16, 17, 33, 510, 511, 512)]
    assert pieces.encode_texts(
        pa.array(texts), MODEL
    ).to_pylist() == REFERENCE_TOKENIZER.encode(texts)


def test_round_trips_edge_case_rows(spark):
    rows = make_edge_case_documents()
    id_sequences = [REFERENCE_TOKENIZER.encode(text or "") for _, text in rows]
    expected = [
        (doc_id, ids, REFERENCE_TOKENIZER.decode(ids))
        for (doc_id, _), ids in zip(rows, id_sequences)
    ]
    docs = documents(spark, rows)
    assert_rows_equal(pieces.round_trip(docs, MODEL), expected)
    decoded_df = pieces.decode(pieces.encode(docs, MODEL), MODEL)
    assert decoded_df.columns == docs.columns
    assert_rows_equal(decoded_df.select("doc_id", "ids", "text"), expected)


def test_decodes_null_and_out_of_range_ids(spark):
    ids_df = create_df(spark, "ids array<int>", [(None,), ([None],), ([-1, 32_000],)])
    assert_rows_equal(
        pieces.decode(ids_df, MODEL).select("text"), [("",), (" ⁇ ",), (" ⁇  ⁇ ",)]
    )


def test_sample_corpus_matches_reference(spark, shop_dir):
    expected = []
    for row in table(shop_dir, "documents"):
        ids = REFERENCE_TOKENIZER.encode(row["text"])
        texts = (",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids))
        expected.append(
            (row["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert_rows_equal(queries.piece_round_trip(spark, shop_dir), expected)


def test_rejects_model_with_unsupported_normalisation(tmp_path):
    # Synthetic model: append an empty normaliser entry, which leaves all defaults enabled.
    (tmp_path / "model").write_bytes(Path(MODEL_PATH).read_bytes() + b"\x1a\x00")
    with pytest.raises(ValueError, match="normalises text"):
        load_piece_model(f"{tmp_path}/model")


def test_empty_input(spark):
    assert pieces.round_trip(documents(spark, []), MODEL).isEmpty()
