import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from routecast.llm.bpe import BytePairCodec, encode_shard
from routecast.llm.merge_replay import Vocabulary
from routecast.llm.queries import RANK_FILE
from routecast.llm.word_splitting import SPLIT_PATTERN, character_kinds, split_words
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_with_clashing_columns,
    table,
    with_clashing_columns,
)

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
FRAGMENTS = [*"  \n\x1c\x00\x85\u3000''stdlmrveS1²é漢😀𝒜.", "'re", "'ll", "'ve"]


def build_tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_token_ids(texts, vocabulary):
    return encode_shard(
        pa.array(texts, pa.string()), vocabulary, character_kinds()
    ).to_pylist()


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load(RANK_FILE)


@pytest.fixture(scope="module")
def expected_ids(codec):
    return build_tiktoken_encoder(codec.vocabulary)


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_split_words_matches_split_pattern(texts):
    words, offsets = split_words(pa.array(texts, pa.string()), character_kinds())
    words_per_text = [
        words[start:end].cast(pa.string()).to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert words_per_text == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@settings(deadline=None)
@given(st.lists(st.binary()))
def test_arbitrary_bytes_round_trip(codec, texts):
    encoded = encode_shard(
        pa.array(texts, pa.binary()), codec.vocabulary, character_kinds()
    )
    assert [
        b"".join(codec.vocabulary.tokens.take(ids.values).to_pylist())
        for ids in encoded
    ] == texts


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text(" \n\t\x1c\x85 　'stdlme1²é漢.<|>")))
def test_encoding_matches_tiktoken_for_arbitrary_text(codec, expected_ids, texts):
    assert encode_token_ids(texts, codec.vocabulary) == [
        expected_ids(text or "") for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", max_size=40)),
)
def test_encoding_matches_tiktoken_for_arbitrary_merge_ranks(tokens, texts):
    vocabulary = Vocabulary.of(
        {
            token: rank
            for rank, token in enumerate([*SINGLE_BYTES, *map(str.encode, tokens)])
        }
    )
    assert encode_token_ids(texts, vocabulary) == list(
        map(build_tiktoken_encoder(vocabulary), texts)
    )


def test_encoding_matches_tiktoken_across_unicode(codec, expected_ids):
    texts = [
        f"a{chr(code_point)}'s"
        for code_point in range(0, 0x34000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert encode_token_ids(texts, codec.vocabulary) == list(map(expected_ids, texts))


def test_edge_case_documents_round_trip(spark, codec, expected_ids):
    encoded_df = codec.tokenize(
        with_clashing_columns(table(spark, EDGE_CASE_DOCUMENTS))
    )
    ids_per_doc = [expected_ids(row[1] or "") for row in EDGE_CASE_DOCUMENTS]
    expected = [
        (*row, ids, len(ids), (row[1] or "").encode())
        for row, ids in zip(EDGE_CASE_DOCUMENTS, ids_per_doc)
    ]
    decoded_df = encoded_df.withColumn("decoded", codec.decode(col("token_ids")))
    assert_rows_with_clashing_columns(
        decoded_df, expected, added=["token_ids", "n_tokens", "decoded"]
    )


def test_invalid_utf8_round_trips_and_null_ids_decode_to_empty_bytes(spark, codec):
    # Deliberately corrupted for the test.
    invalid_utf8 = b"caf\xc3 \xff\xfe ok"
    round_trip = codec.decode(codec.encode(lit(invalid_utf8).cast("string")))
    decoded_nulls = [
        codec.decode(expr(f"cast({ids} AS array<int>)"))
        for ids in ("NULL", "array(NULL, 0)")
    ]
    assert tuple(spark.range(1).select(round_trip, *decoded_nulls).first()) == (
        invalid_utf8,
        b"",
        b"!",
    )


def test_empty_input_returns_no_rows(spark, codec):
    assert codec.tokenize(table(spark, [])).collect() == []


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.of({b"a": 0})
