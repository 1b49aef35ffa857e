"""The perfect binary Golay code of 23 bits, for fuzzy hashing of bit strings.

Every 23-bit word lies within three bits of exactly one of 4,096 codewords. The codewords of
a word and of its 23 one-bit neighbours are its keys (one or six different ones), and two
words that differ in at most two bits always share a key: that of the word between them.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

#: Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
LENGTH, CHECK_BITS = 23, 11


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of each single bit, and the error pattern of each remainder."""
    bits = []
    for i in range(LENGTH):
        value = 1 << i
        for shift in range(LENGTH - 1, CHECK_BITS - 1, -1):
            if value >> shift & 1:
                value ^= GENERATOR << (shift - CHECK_BITS)
        bits.append(value)
    errors = np.zeros(1 << CHECK_BITS, dtype=np.int64)
    for weight in (1, 2, 3):
        for places in combinations(range(LENGTH), weight):
            remainder = 0
            for i in places:
                remainder ^= bits[i]
            errors[remainder] = sum(1 << i for i in places)
    return np.array(bits, dtype=np.int64), errors


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword within three bits of each word."""
    bits, errors = _tables()
    remainder = np.zeros_like(words)
    for i in range(LENGTH):
        remainder ^= np.where(words >> i & 1, bits[i], 0)
    return (words ^ errors[remainder]) >> CHECK_BITS


def keys_within_two(words: np.ndarray, width: int = LENGTH) -> np.ndarray:
    """A row of ``width + 1`` codeword indices per word, with repeats; ``width`` low bits vary."""
    flips = np.r_[0, 1 << np.arange(width)]
    return nearest_codeword(words[:, None] ^ flips[None, :])
