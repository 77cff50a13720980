import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridtally.llm import packing
from gridtally.llm.packing import SequencePacker, assemble_sequences, pack_documents
from gridtally.llm.queries import packing_layout, get_tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import read_rows

BYTE_BPE_FILE = get_tokenizer_path("byte_bpe_50k.json")


def encode_with_reference_tokenizer(tokenizer_path, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def filled(spans):
    """Assert that (key, start, length) spans are contiguous and return the total length per key."""
    end_offsets = Counter()
    for key, start, length in sorted(spans):
        assert start == end_offsets[key] and length > 0
        end_offsets[key] += length
    return end_offsets


@given(st.lists(st.integers(1, 70)), st.integers(1, 32))
def test_packs_each_token_once_into_minimum_sequence_count(lengths, capacity):
    pieces = SequencePacker(capacity).plan(lengths)
    assert filled(piece[:3] for piece in pieces) == dict(enumerate(lengths))
    sequence_lengths = filled(
        (sequence, offset, length) for _, _, length, sequence, offset in pieces
    )
    assert len(sequence_lengths) == math.ceil(sum(lengths) / capacity)
    assert max(sequence_lengths.values(), default=0) <= capacity


def test_assigns_piece_to_lowest_cost_sequence_instead_of_shortest():
    pieces = SequencePacker(12, linear=1, quadratic=1).plan([7, 4, 4, 3])
    assert [piece[3] for piece in sorted(pieces)] == [0, 1, 1, 1]


def test_balances_costs_better_than_sequential_packing():
    packer, rng = SequencePacker(), random.Random(1)
    lengths = [rng.randint(5, 1100) for _ in range(3000)]
    balanced_costs = Counter()
    sequential_costs = Counter()
    position = 0
    for _, _, length, sequence, _ in packer.plan(lengths):
        balanced_costs[sequence] += packer.cost(length)
    for remaining in lengths:
        while length := min(remaining, 2048 - position % 2048):
            sequential_costs[position // 2048] += packer.cost(length)
            remaining = remaining - length
            position = position + length
    assert max(balanced_costs.values()) < max(sequential_costs.values())
    assert np.std([*balanced_costs.values()]) < 0.6 * np.std(
        [*sequential_costs.values()][:-1]
    )


@pytest.mark.parametrize(
    "file", [BYTE_BPE_FILE, get_tokenizer_path("word_bpe_49k.json")]
)
def test_packed_token_ids_match_reference_tokenizer(spark, file):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text("vel", 9 * seed, seed) for seed in range(40)),
    ]
    pieces_df = pack_documents(
        documents(spark, texts), file, 1, SequencePacker(512), 100_000
    ).checkpoint()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df, 512, 7).collect()
    }
    token_ids_by_doc = defaultdict(list)
    for piece in sorted(pieces_df.collect()):
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
            == piece.ids
        )
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert list(token_ids_by_doc.values()) == encode_with_reference_tokenizer(
        file, texts
    )
    for row in sequences.values():
        token_count = sum(row.lengths)
        assert np.frombuffer(row.ids, "<u4")[token_count:].tolist() == [7] * (
            512 - token_count
        )


def test_packing_layout_on_sample_documents(spark, small_dir):
    token_ids = encode_with_reference_tokenizer(
        BYTE_BPE_FILE, [row["text"] for row in read_rows(small_dir, "documents")]
    )
    pieces = packing_layout(spark, small_dir).collect()
    assert filled(piece[:3] for piece in pieces) == dict(enumerate(map(len, token_ids)))
    for piece in pieces:
        doc_token_ids = np.array(token_ids[piece.doc_id], "<u4")
        assert piece[3:5] == (
            zlib.crc32(doc_token_ids[piece.start :][: piece.length]),
            len(doc_token_ids),
        )
    sequence_lengths = filled(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert 2048 * len(sequence_lengths) - sequence_lengths.total() < 2048


def test_distributes_null_id_documents_across_pools(spark):
    texts = [generate_text("kor", 20, seed) for seed in range(400)]
    docs_df = documents(spark, texts, ids=[None] * len(texts))
    pieces = pack_documents(docs_df, BYTE_BPE_FILE, 1, pool_bytes=5000).collect()
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in pieces).values())
        < len(texts) / 4
    )


def test_distributes_heavily_duplicated_row_across_pools(spark, monkeypatch):
    monkeypatch.setattr(packing, "_REPEATS_PER_RUN", 64)
    doc_ids = [5] * 400 + [6, None]
    docs_df = documents(
        spark, [generate_text("kor", 20, 1)] * len(doc_ids), ids=doc_ids
    )
    pieces = pack_documents(docs_df, BYTE_BPE_FILE, 1, pool_bytes=5000).collect()
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        doc_ids
    )
    assert sum(piece.length for piece in pieces) == len(doc_ids) * pieces[0].doc_tokens
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in pieces).values())
        < len(doc_ids) / 4
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = documents(spark, ["same"] * 3, ids=[5, 5, None])
    pieces = (
        pack_documents(docs_df, BYTE_BPE_FILE, 1)
        .select("doc_id", "offset", "length")
        .collect()
    )
    assert pieces == [(5, 0, 2), (5, 2, 2), (None, 4, 2)]
    assert (
        pack_documents(documents(spark, [None]), BYTE_BPE_FILE, 1).first().ids
        == b"\1\0\0\0"
    )
    assert pack_documents(documents(spark, []), BYTE_BPE_FILE, 1).isEmpty()
