"""Fuzzy hashing of 23-bit words with the binary Golay code.

The code is perfect: every word is within Hamming distance 3 of exactly one of the 4,096 codewords.
A word at distance 3 from its nearest codeword is at distance 4 from five more, which are the
nearest codewords of its neighbours (Berkovich and El-Qawasmeh, "Reversing the Error-Correction
Scheme for a Fault-Tolerant Indexing", 2000).
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
NO_KEY = -1

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the indices of the codewords within Hamming distance 4 of each word, nearest first.

    The result has six columns, padded with `NO_KEY`.
    """
    errors = _ERROR_PATTERNS[_compute_syndromes(words)]
    return np.where(errors == NO_KEY, NO_KEY, (words[:, None] ^ errors) >> _CHECK_BITS)


def compute_fuzzy_keys(words: np.ndarray) -> np.ndarray:
    """Return codeword indices as keys, such that words within Hamming distance 1 share a key.

    Of two words that differ in one bit, exactly one has even parity. That word emits all nearby
    codewords, so the odd-parity word only needs its nearest one.
    """
    keys = find_nearby_codewords(words)
    keys[np.bitwise_count(words) % 2 == 1, 1:] = NO_KEY
    return keys


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_error_patterns() -> np.ndarray:
    """Map each syndrome to its error patterns of Hamming weight up to 4, lowest weight first."""
    bit_positions = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_positions])
    table = np.full((1 << _CHECK_BITS, 6), NO_KEY)
    pattern_counts = [0] * (1 << _CHECK_BITS)
    for pattern, syndrome in zip(
        patterns.tolist(), _compute_syndromes(patterns).tolist()
    ):
        table[syndrome, pattern_counts[syndrome]] = pattern
        pattern_counts[syndrome] += 1
    return table


_ERROR_PATTERNS = _build_error_patterns()
