from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from bronzegate.llm.bpe import (
    SPLIT_PATTERN,
    TreeCodec,
    decode_documents,
    encode_documents,
    read_ranks,
)
from bronzegate.llm.queries import RANKS_FILE, round_trip_bpe
from bronzegate.llm.workers import BoundedCache
from tests.helpers import assert_same_rows, bag, frame, records
from tests.llm.corpus import make_edge_case_rows, require_vocabulary_path

RANKS = read_ranks(require_vocabulary_path(RANKS_FILE))
CODEC = TreeCodec(RANKS)
REFERENCE_ENCODING = tiktoken.Encoding(
    "test", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)


@settings(max_examples=400, deadline=None)
@given(
    st.text("aeht é中😀'sl1 \n\t\r\x1c\x85\xa0.-=", max_size=120)
    | st.text(st.characters(max_codepoint=0x52F))
)
def test_encoding_matches_tiktoken_and_round_trips(text):
    ids = CODEC.encode(text)
    assert ids.tolist() == REFERENCE_ENCODING.encode_ordinary(text)
    assert CODEC.decode(ids) == text.encode()


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", max_size=30), min_size=3),
)
def test_join_is_associative_for_any_ranks(tokens, parts):
    byte_tokens = [bytes([byte]) for byte in range(256)]
    codec = TreeCodec(
        {
            token: rank
            for rank, token in enumerate(
                byte_tokens + [token.encode() for token in tokens]
            )
        }
    )
    a, b, c = (codec.reduce(part.encode()) for part in parts[:3])
    expected = codec.merge("".join(parts[:3]).encode())
    assert (
        codec.join(codec.join(a, b), c) == codec.join(a, codec.join(b, c)) == expected
    )


@pytest.mark.parametrize(
    "text",
    [" " + "a" * 20_001, "=" * 9_999, "中文" * 3_000, "ab" * 5_000 + " " * 3_000],
)
def test_very_long_piece_matches_tiktoken(text):
    assert CODEC.encode(text).tolist() == REFERENCE_ENCODING.encode_ordinary(text)


def test_sample_data_matches_tiktoken(spark, sample_dir, sample_docs):
    def build_expected_row(row):
        ids = REFERENCE_ENCODING.encode_ordinary(row["text"] or "")
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"] or "")
        ]
        return dict(
            zip(
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                [row["doc_id"], len(ids), *digests],
            )
        )

    assert_same_rows(
        round_trip_bpe(spark, sample_dir), map(build_expected_row, sample_docs)
    )


def test_edge_case_rows_round_trip(odd_docs, no_docs):
    decoded_df = decode_documents(encode_documents(odd_docs, RANKS), RANKS)
    assert_same_rows(
        decoded_df,
        [
            {"doc_id": row[0], "decoded": (row[1] or "").encode()}
            for row in make_edge_case_rows()
        ],
    )
    assert records(encode_documents(no_docs, RANKS)) == []


def test_invalid_token_ids_decode_to_null(spark):
    encoded_df = frame(
        spark,
        [(1, None), (2, [-1]), (3, [10**6]), (4, [None])],
        "doc_id bigint, ids array<int>",
    )
    assert bag(decode_documents(encoded_df, RANKS), "decoded") == {(None,): 4}


def test_bounded_cache_respects_size_limit():
    cache = BoundedCache(len, 10)
    assert [cache["x" * size] for size in range(100)] == list(range(100))
    assert len(cache) <= 10 and "" in cache
