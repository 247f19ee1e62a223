import struct
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from bronzegate.llm.piece_model import CONTROL, NORMAL, UNKNOWN, PieceModel
from bronzegate.llm.pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from bronzegate.llm.queries import PIECE_MODEL_FILE, round_trip_pieces
from tests.helpers import assert_same_rows, bag, frame, records
from tests.llm.corpus import make_edge_case_rows, require_vocabulary_path

MODEL = PieceModel.read(require_vocabulary_path(PIECE_MODEL_FILE))
ENCODER = PieceEncoder(MODEL)
DECODER = PieceDecoder(MODEL)
REFERENCE_PROCESSOR = SentencePieceProcessor(
    model_file=require_vocabulary_path(PIECE_MODEL_FILE)
)


def build_model_file(scores, add_dummy_prefix=True, model_type=2, removes_spaces=False):
    """Serialize pieces and scores as a SentencePiece model protobuf. Each field must be shorter than 128 bytes."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [
        ("<unk>", 0, UNKNOWN),
        ("<s>", 0, CONTROL),
        *[(*entry, NORMAL) for entry in scores.items()],
    ]
    pieces = [
        encode_field(1, text.encode()) + struct.pack("<BfBB", 21, score, 24, piece_type)
        for text, score, piece_type in entries
    ]
    options = encode_field(2, bytes([24, model_type])) + encode_field(
        3, bytes([24, add_dummy_prefix, 32, removes_spaces])
    )
    return b"".join(encode_field(1, piece) for piece in pieces) + options


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("aeht  é中😀▁<s>0x1\n\t\r\0\xa0�.-=", max_size=80)
        | st.text(max_size=30),
        max_size=5,
    )
)
def test_encode_and_decode_match_sentencepiece(texts):
    ids = ENCODER.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [REFERENCE_PROCESSOR.encode(text) for text in texts]
    assert DECODER.decode(ids).to_pylist() == [
        REFERENCE_PROCESSOR.decode(row_ids) for row_ids in ids.to_pylist()
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705), max_size=8
        ),
        max_size=4,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(id_lists):
    assert DECODER.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        REFERENCE_PROCESSOR.decode(ids) for ids in id_lists
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=4), st.integers(-4, 0), max_size=30
    ),
    st.booleans(),
    st.lists(st.text("aab c", max_size=40), min_size=3, max_size=3),
)
def test_backtracking_matches_bpe_merges_for_arbitrary_pieces_and_tied_scores(
    scores, add_dummy_prefix, texts
):
    model_proto = build_model_file(scores | {"a": 0}, add_dummy_prefix)
    model = PieceModel.parse(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    ids = PieceEncoder(model).encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert PieceDecoder(model).decode(ids).to_pylist() == [
        reference.decode(row_ids) for row_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize(
    "text",
    ["a" * 200_001, "=" * 99_999, "中文" * 30_000, "ab" * 50_000 + " " * 3_001 + "x"],
)
def test_encodes_very_long_word(text):
    assert ENCODER.encode(pa.array([text])).to_pylist() == [
        REFERENCE_PROCESSOR.encode(text)
    ]


def test_rejects_unsupported_model():
    with pytest.raises(
        ValueError, match="not of the merge type and removes extra spaces"
    ):
        PieceModel.parse(build_model_file({"a": 0}, model_type=1, removes_spaces=True))


def test_sample_data_matches_sentencepiece(spark, sample_dir, sample_docs):
    def build_expected_row(row):
        ids = REFERENCE_PROCESSOR.encode(row["text"] or "")
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), REFERENCE_PROCESSOR.decode(ids))
        ]
        return dict(
            zip(
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                [row["doc_id"], len(ids), *digests],
            )
        )

    assert_same_rows(
        round_trip_pieces(spark, sample_dir), map(build_expected_row, sample_docs)
    )


def test_edge_case_rows_round_trip(odd_docs, no_docs):
    decoded_df = decode_pieces(encode_pieces(odd_docs, MODEL), MODEL)
    assert_same_rows(
        decoded_df,
        [{"doc_id": row[0], "decoded": row[1] or ""} for row in make_edge_case_rows()],
    )
    assert records(encode_pieces(no_docs, MODEL)) == []


def test_invalid_ids_decode_to_null(spark):
    rows = [
        (1, None),
        (2, [5, -1]),
        (3, [2**40]),
        (4, [None]),
        (5, []),
        (6, [1, 272, 2]),
    ]
    decoded_df = decode_pieces(
        frame(spark, rows, "doc_id bigint, ids array<bigint>").coalesce(1), MODEL
    )
    assert bag(decoded_df, "decoded") == {(None,): 4, ("",): 1, ("the",): 1}
