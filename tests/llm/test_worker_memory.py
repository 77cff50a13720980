"""Tests for Python worker memory usage during and after a task."""

import tracemalloc

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from gridtally.llm import texts
from gridtally.llm.packing import _Encoder


def test_releases_memory_after_task_completes(monkeypatch):
    events = []
    monkeypatch.setattr(texts, "release_memory", lambda: events.append("released"))
    for batch in texts.releasing_memory(lambda batches: map(str.upper, batches))(
        iter("ab")
    ):
        events.append(batch)
    assert events == ["A", "B", "released"]


def test_tokenizer_peak_memory_is_bounded_by_block_size():
    vocabulary = {
        char: n for n, char in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, []))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    rows = ["", *(f"a b{n % 97} c " * 500 for n in range(2000)), ""]
    encoder = _Encoder(tokenizer.to_str(), np.dtype("uint8"))
    block = pa.array(rows)
    tracemalloc.start()
    try:
        token_ids, offsets = encoder.encode(block)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * block.nbytes
    assert np.diff(offsets).tolist() == [len(row) for row in rows]
    for n in range(0, len(rows), 125):
        assert (
            token_ids[offsets[n] : offsets[n + 1]].tolist()
            == tokenizer.encode(rows[n]).ids
        )
