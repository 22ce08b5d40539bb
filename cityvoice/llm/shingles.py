"""Words of a text and 64-bit fingerprints of its word sequences, in numpy.

A polynomial runs over the bytes of the words joined by single spaces; the
fingerprint of any run of words is a difference of two of its prefix sums, so
one pass serves all of them. Two different sequences share a fingerprint with a
chance of about one in 2**64.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def _power(base: int, count: int) -> np.ndarray:
    if len(_powers[base]) < count:
        table = np.full(1 << (count - 1).bit_length(), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:count]


def sequence_prints(words: list[bytes], width: int) -> np.ndarray:
    """Fingerprints of each ``width`` neighbouring words, in text order; empty if there are fewer words."""
    if len(words) < width or not words:
        return np.zeros(0, np.uint64)
    text = np.frombuffer(b" ".join(words), np.uint8)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(BYTE_CODES[text] * _power(BASE, len(text)), out=sums[1:])
    gaps = np.flatnonzero(text == 32)
    starts = np.concatenate(([0], gaps + 1))[: len(words) - width + 1]
    ends = np.concatenate((gaps, [len(text)]))[width - 1 :]
    return mixed((sums[ends] - sums[starts]) * _power(INVERSE, len(text))[starts])


def word_prints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the words that lie from ``starts`` to ``ends`` in ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * _power(BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(INVERSE, len(data))[starts])
