import zlib
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from bronzegate.llm import token_files
from bronzegate.llm.queries import WORD_TOKENIZER_FILE, pack_token_ids
from bronzegate.llm.simple8b import SELECTOR_COUNTS, FIRST_ESCAPED_ID, PackedIds, pack
from bronzegate.llm.token_files import read_token_files, write_token_files
from bronzegate.storage.scratch import make_scratch_path
from tests.helpers import assert_same_rows, records
from tests.llm.corpus import documents, make_edge_case_rows, require_vocabulary_path

TOKENIZER_PATH = require_vocabulary_path(WORD_TOKENIZER_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def ids_of(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8), st.data()
)
def test_packed_ids_round_trip_for_any_range(runs, data):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[], *[rng.integers(0, 1 << bits, size) for bits, size in runs]]
    ).astype(np.uint32)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    packed = PackedIds.of(ids)
    assert packed.read(0, len(ids)).tolist() == ids.tolist()
    assert packed.read(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize(
    ("value", "count"),
    [(0, 240), (1, 60), (7, 20), (255, 7), (2**15 - 1, 4), (2**31, 1)],
)
def test_pack_chooses_densest_selector(value, count):
    words, _ = pack(np.full(500, value, np.uint32))
    assert SELECTOR_COUNTS[words[0] >> np.uint64(60)] == count


def test_large_ids_are_escaped_without_reducing_packing_density():
    packed = PackedIds.of(
        np.array([20_000, 20_000, 20_000, FIRST_ESCAPED_ID + 5] * 256, np.uint32)
    )
    assert (len(packed.words), len(packed.escape_words)) == (256, 14)


def test_sample_data_matches_reference_tokenizer(spark, sample_dir, sample_docs):
    expected, start = [], 0
    for row in sample_docs:
        ids = ids_of(row["text"])
        expected.append(
            {
                **row,
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": zlib.crc32(array("I", ids)),
            }
        )
        start += len(ids)
    assert_same_rows(pack_token_ids(spark, sample_dir), expected)


@pytest.mark.parametrize("by_word", [False, True])
def test_writes_all_edge_case_rows_in_order(spark, odd_docs, tmp_path, by_word):
    write_token_files(
        odd_docs, str(tmp_path), TOKENIZER_PATH, 2, by_word, segment_bytes=500
    )
    actual = sorted(
        records(read_token_files(spark, str(tmp_path))), key=lambda row: row["start"]
    )
    assert [row["doc_id"] for row in actual] == [None, 1, 2, 3, 4, 4, 5, 5, 6, 7]
    assert [row["start"] for row in actual] == np.cumsum(
        [0] + [row["n_tokens"] for row in actual[:-1]]
    ).tolist()
    assert Counter((r["doc_id"], *r["ids"]) for r in actual) == Counter(
        (r[0], *ids_of(r[1])) for r in make_edge_case_rows()
    )


def test_per_word_encoding_matches_full_text_for_combining_marks_and_unicode_whitespace(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    fragments = [
        "a",
        "Ж",
        "'s",
        "^",
        "!",
        "7",
        "\u0301",
        "Σ",
        "😀",
        "\u00a0",
        "\u2028",
        "\x1c",
        "\0",
        " ",
        " ",
        "\n",
    ]
    texts = [
        "".join(fragments[i] for i in rng.integers(0, len(fragments), size))
        for size in range(200)
    ]
    texts += [text.replace("^", "") for text in texts] + ["long" * 500]
    write_token_files(
        documents(spark, list(enumerate(texts))),
        str(tmp_path),
        TOKENIZER_PATH,
        2,
        True,
        segment_bytes=500,
    )
    actual = {
        row["doc_id"]: row["ids"]
        for row in records(read_token_files(spark, str(tmp_path)))
    }
    assert actual == dict(enumerate(map(ids_of, texts)))


@pytest.fixture(scope="module")
def word_encoder():
    return token_files._Encoder(REFERENCE_TOKENIZER.to_str(), by_word=True)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none() | st.text("aZJIT@[`{.,;:!?'s7 éΣ\u030c\u0307\u0308", max_size=12),
        min_size=2,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_for_uppercase_punctuation_and_diacritics(
    word_encoder, texts
):
    actual = word_encoder(pa.array(texts, pa.string()).slice(1))
    assert [[*array("I", ids), 2] for ids in actual] == [
        ids_of(text) for text in texts[1:]
    ]


def test_case_and_punctuation_variants_share_one_cache_entry():
    encoder = token_files._Encoder(REFERENCE_TOKENIZER.to_str(), by_word=True)
    encoder(pa.array(["Word word, WORD. word"]))
    assert set(encoder._known) == {b"word", b",", b"."}


@pytest.mark.parametrize(
    ("step", "other"),
    [
        ("normalizer", normalizers.NFC()),
        ("pre_tokenizer", pre_tokenizers.WhitespaceSplit()),
    ],
)
def test_variants_are_not_normalized_when_tokenizer_distinguishes_them(step, other):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    text = "Word word, WORD. word"
    setattr(tokenizer, step, other)
    (actual,) = token_files._Encoder(tokenizer.to_str(), by_word=True)(pa.array([text]))
    assert (
        list(array("I", actual))
        == tokenizer.encode(text, add_special_tokens=False).ids
        != ids_of(text)[:-1]
    )


def test_rejects_overwrite_and_detects_corruption(spark, odd_docs, tmp_path):
    write_token_files(odd_docs, str(tmp_path), TOKENIZER_PATH, 2)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(odd_docs, str(tmp_path), TOKENIZER_PATH, 2)
    token_file = next(tmp_path.glob("*.s8b"))
    # Deliberately corrupt the last byte.
    token_file.write_bytes(token_file.read_bytes()[:-1] + b"\xff")
    with pytest.raises(Exception, match="damaged"):
        records(read_token_files(spark, str(tmp_path)))


def test_local_path_requires_file_scheme_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "_runs_locally", lambda spark: False)
    docs = documents(spark, [(1, "one word")])
    with pytest.raises(ValueError, match="own disk"):
        write_token_files(docs, f"{tmp_path}/bare", TOKENIZER_PATH, 2)
    write_token_files(
        docs, output_dir := f"file://{tmp_path}/a mount", TOKENIZER_PATH, 2
    )
    assert [row["ids"] for row in records(read_token_files(spark, output_dir))] == [
        ids_of("one word")
    ]
    assert len(list((tmp_path / "a mount").glob("*.s8b"))) == 1


def test_checkpoint_dir_is_treated_as_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(token_files, "_runs_locally", lambda spark: False)
    write_token_files(
        documents(spark, [(1, "one word")]),
        output_dir := make_scratch_path(spark, "tokens"),
        TOKENIZER_PATH,
        2,
    )
    assert [row["ids"] for row in records(read_token_files(spark, output_dir))] == [
        ids_of("one word")
    ]


def test_hadoop_only_filesystem_matches_local_filesystem(spark, odd_docs, tmp_path):
    (tmp_path / "store").mkdir()
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./data", f"file://{tmp_path}/store"
    )
    results = []
    for output_dir in (f"{tmp_path}/near", "viewfs://far/data/tokens"):
        write_token_files(odd_docs, output_dir, TOKENIZER_PATH, 2, segment_bytes=500)
        results.append(
            sorted(
                records(read_token_files(spark, output_dir)),
                key=lambda row: row["start"],
            )
        )
    assert results[0] == results[1] and len(results[1]) == len(make_edge_case_rows())


def test_handles_empty_input(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path), TOKENIZER_PATH, 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
