import random
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm.byte_bpe import (
    MAX_SHARED_WORDS,
    WORD_PATTERN,
    BytePairCodec,
    encode_word_with_heap,
)
from gridtally.llm.queries import token_round_trip, get_tokenizer_path
from gridtally.llm.texts import split_at_whitespace
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, read_rows

CODEC = BytePairCodec.read(get_tokenizer_path("byte_bpe_50k.tiktoken"))


def build_tiktoken_encoder(codec):
    options = {
        "pat_str": WORD_PATTERN,
        "mergeable_ranks": codec.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


encode = build_tiktoken_encoder(CODEC)


@pytest.mark.parametrize(
    "ranks, shared_words",
    [("byte_bpe_50k.tiktoken", 0), ("byte_bpe_multi_50k.tiktoken", MAX_SHARED_WORDS)],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, shared_words):
    codec = BytePairCodec.read(get_tokenizer_path(ranks))
    unicode_sample = "".join(
        map(chr, [*range(0x800), *range(0x800, 0xD000, 97), 0x1F600, 0x10FFFF])
    )
    texts = [
        *EDGE_CASE_TEXTS,
        unicode_sample,
        "a" * 255,
        " " * 300,
        generate_text("ури", 300, 1),
        "twice",
        "twice",
    ]
    ids = [*range(len(texts) - 2), None, None]
    encoded_df = codec.encode(documents(spark, texts, ids=ids), shared_words)
    tiktoken_encode = build_tiktoken_encoder(codec)
    expected = [
        (i, tiktoken_encode(text or ""), (text or "").encode())
        for i, text in zip(ids, texts)
    ]
    assert encoded_df.withColumn("decoded", codec.decode("ids")).collect() == expected


def test_handles_arbitrary_rank_order_and_tokens_unreachable_by_merges(spark):
    words = [
        bytes(letters)
        for size in range(2, 8)
        for letters in product(b"abc", repeat=size)
    ]
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *random.Random(1).sample(words[:117], 70),
    ]
    codec = BytePairCodec({token: rank for rank, token in enumerate([*tokens, b"xyz"])})
    texts = [*map(bytes.decode, words), "xyz", "axyz"]
    tiktoken_encode = build_tiktoken_encoder(codec)
    assert codec.encode(documents(spark, texts)).collect() == [
        *enumerate(map(tiktoken_encode, texts))
    ]


def test_sample_document_digests_match_tiktoken(spark, small_dir):
    def compute_digests(text):
        ids = np.array(encode(text), "<u4")
        return len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()

    expected = [
        (row["doc_id"], *compute_digests(row["text"]))
        for row in read_rows(small_dir, "documents")
    ]
    assert_same_rows(token_round_trip(spark, small_dir), expected)


@given(st.text("aabeinorstäß", min_size=1, max_size=400))
def test_heap_encoder_matches_tiktoken(word):
    assert encode_word_with_heap(word.encode(), CODEC.ranks) == encode(word)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("a1.'s é  \n\t\x1c\x85\xa0  　あ"), min_size=1))
def test_chunked_encoding_matches_full_text_encoding(texts):
    chunks, offsets = split_at_whitespace(pa.array(texts))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert sum(map(encode, chunks[start:stop].to_pylist()), []) == encode(text)


def test_handles_empty_input(spark):
    assert CODEC.encode(documents(spark, [])).isEmpty()
