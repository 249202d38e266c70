"""Test both encoders against their reference libraries, and BPE decoding with round trips."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from hingeline.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    merge_pairs,
    read_ranks,
)
from hingeline.llm.queries import RANK_FILE, TOKENIZER_FILE, byte_pair_round_trip
from hingeline.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    ChunkCache,
    load_encoder,
    encode_text,
    resolve_vocabulary_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_texts,
)

TEXT_FRAGMENTS = [*"ab sS'.,!1é\n\t\x1c\x85\xa0   　😀", "'ll", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=6
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_vocabulary_path(RANK_FILE))


def make_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def as_ids(encoded):
    return np.frombuffer(encoded, TOKEN_ID_DTYPE).tolist()


@settings(max_examples=500, deadline=None)
@given(texts=TEXTS, max_chunks=st.sampled_from([1, 8, 1000]))
def test_chunking_preserves_regex_matches_for_any_cache_size(texts, max_chunks):
    def bracket_matches(text):
        return "".join(
            f"[{match}]" for match in regex.findall(SPLIT_PATTERN, text)
        ).encode()

    def encode_chunks(chunks):
        return pa.array(
            [bracket_matches(chunk.decode()) for chunk in chunks.to_pylist()],
            pa.binary(),
        )

    cache = ChunkCache(max_chunks)
    for batch in (texts[:2], texts[2:], texts, texts[::-1]):
        actual = cache.encode(pa.array(batch, pa.string()), encode_chunks)
        assert actual.to_pylist() == list(map(bracket_matches, batch))


@settings(max_examples=500, deadline=None)
@given(texts=TEXTS)
def test_chunked_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    actual = encoder(pa.array(texts, pa.string())).to_pylist()
    assert list(map(as_ids, actual)) == list(map(library_ids, texts))


def test_special_tokens_can_be_encoded_as_plain_text(spark):
    path = resolve_vocabulary_path(TOKENIZER_FILE)
    text = "one <|endoftext|> two<|endoftext|>"
    encoded_col = encode_text(load_encoder(spark, path, special_as_text=True), "text")
    actual = as_ids(*make_documents_df(spark, [(0, text)]).select(encoded_col).first())
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    assert actual == tokenizer.encode(text, add_special_tokens=False).ids
    assert tokenizer.token_to_id("<|endoftext|>") not in actual


def test_tokenizer_with_normalizer_encodes_without_chunking(spark):
    path = resolve_vocabulary_path("word_bpe_49k.json")
    docs_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    actual = collect_by_id(
        docs_df.select("doc_id", encode_text(load_encoder(spark, path), "text"))
    )
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert (
            as_ids(*actual[doc_id])
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
    st.text("abc", min_size=1),
)
def test_merge_pairs_matches_tiktoken_for_any_rank_order(tokens, text):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    custom_ranks = {token: rank for rank, token in enumerate(vocabulary)}
    assert merge_pairs(text.encode(), custom_ranks) == make_tiktoken_encoding(
        custom_ranks, ".+"
    ).encode_ordinary(text)


@pytest.mark.parametrize(
    "pattern", [SPLIT_PATTERN, r"\p{L}+[\r\n ]*|\p{N}{1,3}|[^\p{L}\p{N}]"]
)
def test_codec_matches_tiktoken_and_round_trips_edge_cases(spark, ranks, pattern):
    codec = BytePairCodec(spark, ranks, pattern)
    reference = make_tiktoken_encoding(ranks, pattern)
    encoded_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)).withColumn(
        "ids", codec.encode("text")
    )
    actual = collect_by_id(encoded_df.select("doc_id", "ids", codec.decode("ids")))
    for doc_id, text in enumerate(text or "" for text in EDGE_CASE_TEXTS):
        ids, decoded = actual[doc_id]
        assert (as_ids(ids), decoded) == (
            reference.encode_ordinary(text),
            text.encode(),
        )


def test_codec_rejects_incomplete_vocabulary_and_unknown_ids(spark, ranks):
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec(spark, {b"a": 0})
    unknown_id = lit(np.array([len(ranks)], TOKEN_ID_DTYPE).tobytes())
    with pytest.raises(PythonException, match="not in the vocabulary"):
        spark.range(1).select(BytePairCodec(spark, ranks).decode(unknown_id)).collect()


def test_round_trip_report_digests_match_tiktoken(spark, small_data, ranks):
    encode = make_tiktoken_encoding(ranks).encode_ordinary
    expected = {}
    for doc_id, text in read_texts(small_data).items():
        ids = np.array(encode(text), TOKEN_ID_DTYPE)
        digests = (hashlib.sha256(value).hexdigest() for value in (ids, text.encode()))
        expected[doc_id] = (len(ids), *digests)
    assert collect_by_id(byte_pair_round_trip(spark, small_data)) == expected
