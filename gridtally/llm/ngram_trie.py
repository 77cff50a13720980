"""A trigram language model stored as an Elias-Fano trie.

The layout follows Pibiri and Venturini, "Handling Massive N-Gram Datasets Efficiently" (2019).
For a trigram (w1, w2, w3), the context is stored in reverse order, so the model can be partitioned
by w2 and each trie can serve all lookups for the w2 values it contains:

    w2 -- w3                    backoff -- probability
     +-- w1 -- w3                  +-- backoff -- probability
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import batched
from typing import Protocol

import numpy as np
import pyarrow as pa

from gridtally.llm.elias_fano import EliasFano
from gridtally.llm.texts import (
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_offsets,
)

WORD_BITS = 32
# Two ids must fit into a signed 64-bit integer.
WORD_IDS = 1 << WORD_BITS - 1
ABSENT = -1
# Subtracted from every count; the freed probability mass goes to the lower-order model.
KNESER_NEY_DISCOUNT = 0.9

_WORD_MASK = (1 << WORD_BITS) - 1
_QUANTIZATION_LEVELS = 256
_KEY_DTYPE = np.dtype([("context", np.int64), ("word", np.int64)])

# Callback that takes the w2 and w3 ids of bigrams, sorted by w2. For each w2 that is split across
# several tries, it yields the slice of its bigrams, their probabilities and its backoff weight.
SplitBigrams = Callable[
    [np.ndarray, np.ndarray], Iterable[tuple[slice, np.ndarray, float]]
]


class Unigrams(Protocol):
    """Unigram probabilities, indexed by word id."""

    def __getitem__(self, ids: np.ndarray, /) -> np.ndarray: ...


def pack_trigram_keys(w1: np.ndarray, w2: np.ndarray, w3: np.ndarray) -> np.ndarray:
    """Pack trigram word ids into (`context`, `word`) records that sort in trie order."""
    return _build_keys(w2 << WORD_BITS | w1, w3)


def unpack_trigram_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (w1, w2, w3) word ids of keys built by `pack_trigram_keys`."""
    return keys["context"] & _WORD_MASK, keys["context"] >> WORD_BITS, keys["word"]


def deduplicate_keys(
    context: np.ndarray, word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (`context`, `word`) keys and each input's index among them."""
    contexts, rank = np.unique(context, return_inverse=True)
    pairs, inverse = np.unique(rank << WORD_BITS | word, return_inverse=True)
    return _build_keys(contexts[pairs >> WORD_BITS], pairs & _WORD_MASK), inverse


class TrieLevel:
    """One level of the trie, in which each node has a word id and an 8-bit quantized value.

    Each word id is offset by the last encoded value of the previous context. This makes the whole
    level a single increasing sequence, like its pointers, so both can be Elias-Fano encoded.
    """

    ARRAYS = 2 * EliasFano.ARRAYS + 2

    def __init__(self, arrays: Sequence[np.ndarray]) -> None:
        pointers, words, (self._codes, self._values) = batched(arrays, EliasFano.ARRAYS)
        self._pointers = EliasFano(pointers)
        self._words = EliasFano(words)

    @staticmethod
    def encode(
        pointers: np.ndarray, words: np.ndarray, values: np.ndarray
    ) -> list[np.ndarray]:
        """Encode the sorted child `words` of each parent. Every parent must have at least one."""
        bases = lengths_to_offsets(words[pointers[1:] - 1] + 1)
        shifted_ids = np.append(0, np.repeat(bases[:-1], np.diff(pointers)) + words + 1)
        step = (np.ptp(values) or 1.0) / (_QUANTIZATION_LEVELS - 1)
        codes = np.rint((values - values.min()) / step).astype(np.uint8)
        codebook = np.bincount(codes, values) / np.maximum(np.bincount(codes), 1)
        return [
            *EliasFano.encode(pointers),
            *EliasFano.encode(shifted_ids),
            codes,
            codebook,
        ]

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word), or `ABSENT` if either node is missing."""
        nodes = np.full(len(parents), ABSENT)
        present = np.flatnonzero(parents != ABSENT)
        # Duplicates are adjacent in sorted queries, so look up each run only once.
        runs = find_run_offsets(parents[present] << WORD_BITS | words[present])
        parents = parents[present[runs[:-1]]]
        words = words[present[runs[:-1]]]
        parent_offsets = find_run_offsets(parents)
        bases = self._words.at(self._pointers.at(parents[parent_offsets[:-1]]))
        ends = self._pointers.at(parents[parent_offsets[:-1]] + 1)
        parent_idx = offsets_to_row_indices(parent_offsets)
        position, is_match = self._words.successor(bases[parent_idx] + words + 1)
        children = np.where(
            is_match & (position <= ends[parent_idx]), position - 1, ABSENT
        )
        nodes[present] = np.repeat(children, np.diff(runs))
        return nodes

    def value(self, nodes: np.ndarray, default: np.ndarray | float) -> np.ndarray:
        """Return the dequantized value of each node, or `default` where the node is `ABSENT`."""
        return np.where(nodes == ABSENT, default, self._values[self._codes[nodes]])


class Followers:
    """The successors of one word, each with the bigram's count of distinct preceding words."""

    def __init__(self, content: pa.Buffer) -> None:
        *words, self._counts = _read_arrays(content)
        self._words = EliasFano(words)

    @staticmethod
    def encode(words: np.ndarray, counts: np.ndarray) -> pa.Buffer:
        """Encode sorted, distinct words with their exact counts."""
        downcast_counts = counts.astype(np.min_scalar_type(counts.max()))
        return _write_arrays([*EliasFano.encode(words), downcast_counts])

    def counts(self, words: np.ndarray) -> np.ndarray:
        """Return the continuation count of each word, or 0 if it is not a successor."""
        position, is_match = self._words.successor(words)
        return np.where(is_match, self._counts.take(position, mode="clip"), 0)


class Trie:
    """A zero-copy view of the buffer returned by `encode`, queried without decompressing it."""

    def __init__(self, content: pa.Buffer) -> None:
        levels = map(TrieLevel, batched(_read_arrays(content), TrieLevel.ARRAYS))
        self._lasts, self._bigrams, self._pairs, self._trigrams = levels

    @staticmethod
    def encode(
        keys: np.ndarray,
        counts: np.ndarray,
        unigrams: Unigrams,
        split_bigrams: SplitBigrams = lambda w2, w3: (),
    ) -> pa.Buffer:
        """Apply interpolated Kneser-Ney smoothing to sorted, distinct trigrams and encode them.

        `keys` must contain all trigrams of each w2 that `split_bigrams` does not cover.
        """
        w1, w2, w3 = unpack_trigram_keys(keys)
        bigrams, bigram_idx, continuation_counts = np.unique(
            w2 << WORD_BITS | w3, return_inverse=True, return_counts=True
        )
        w2_runs = find_run_offsets(bigrams >> WORD_BITS)
        pair_runs = find_run_offsets(keys["context"])
        next_words = bigrams & _WORD_MASK
        bigram_probs, w2_backoff = _interpolate(
            continuation_counts, w2_runs, unigrams[next_words]
        )
        context_idx = offsets_to_row_indices(w2_runs)
        for span, probs, backoff in split_bigrams(bigrams >> WORD_BITS, next_words):
            bigram_probs[span], w2_backoff[context_idx[span.start]] = probs, backoff
        trigram_probs, pair_backoff = _interpolate(
            counts, pair_runs, bigram_probs[bigram_idx]
        )
        pair_starts = pair_runs[:-1]
        levels = (
            (
                np.array([0, len(w2_runs) - 1]),
                bigrams[w2_runs[:-1]] >> WORD_BITS,
                w2_backoff,
            ),
            (w2_runs, next_words, bigram_probs),
            (find_run_offsets(w2[pair_starts]), w1[pair_starts], pair_backoff),
            (pair_runs, w3, trigram_probs),
        )
        encoded = (
            TrieLevel.encode(pointers, words, np.log10(p))
            for pointers, words, p in levels
        )
        return _write_arrays([array for level in encoded for array in level])

    def log_probabilities(
        self,
        keys: np.ndarray,
        unigrams: Unigrams,
        split_bigrams: SplitBigrams = lambda w2, w3: (),
    ) -> np.ndarray:
        """Return log10 P(w3 | w1, w2) for each trigram. `keys` must be sorted."""
        w1, w2, w3 = unpack_trigram_keys(keys)
        w2_nodes = self._lasts.find(np.zeros_like(w2), w2)
        pair_nodes = self._pairs.find(w2_nodes, w1)
        trigram_nodes = self._trigrams.find(pair_nodes, w3)
        log_probs = self._trigrams.value(
            trigram_nodes, self._pairs.value(pair_nodes, 0)
        )

        unseen = np.flatnonzero(trigram_nodes == ABSENT)
        bigrams, inverse = np.unique(
            w2[unseen] << WORD_BITS | w3[unseen], return_inverse=True
        )
        w2 = bigrams >> WORD_BITS
        w3 = bigrams & _WORD_MASK
        w2_nodes = self._lasts.find(np.zeros_like(w2), w2)
        bigram_nodes = self._bigrams.find(w2_nodes, w3)
        lower_order = self._bigrams.value(
            bigram_nodes, self._lasts.value(w2_nodes, 0) + np.log10(unigrams[w3])
        )
        for span, probs, _ in split_bigrams(w2, w3):
            lower_order[span] = np.log10(probs)
        log_probs[unseen] += lower_order[inverse]
        return log_probs


def serialize_batch(batch: pa.RecordBatch) -> pa.Buffer:
    """Serialize a batch as an Arrow IPC file, whose columns can be read from a memory map."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write(batch)
    return sink.getvalue()


def _build_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    keys = np.empty(len(word), _KEY_DTYPE)
    keys["context"], keys["word"] = context, word
    return keys


def _write_arrays(arrays: Sequence[np.ndarray]) -> pa.Buffer:
    lists = [pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays]
    return serialize_batch(pa.record_batch(lists, [str(i) for i in range(len(lists))]))


def _read_arrays(content: pa.Buffer) -> list[np.ndarray]:
    return [
        column.values.to_numpy() for column in pa.ipc.open_file(content).get_batch(0)
    ]


def _interpolate(
    counts: np.ndarray, offsets: np.ndarray, lower_order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return interpolated probabilities and backoff weights for counts grouped by context."""
    totals = np.add.reduceat(counts, offsets[:-1])
    context_idx = offsets_to_row_indices(offsets)
    backoff = KNESER_NEY_DISCOUNT * np.diff(offsets) / totals
    return (counts - KNESER_NEY_DISCOUNT) / totals[context_idx] + backoff[
        context_idx
    ] * lower_order, backoff
