"""Words of whole texts as arrays of 64-bit hashes, and rolling hashes of word runs."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))
"""Lower-cases A-Z and turns everything but letters, digits and non-ASCII bytes into spaces."""

FACTOR = np.uint64(0x9E3779B97F4A7C15)
"""An odd constant (2**64 over the golden ratio) that spreads bits when multiplied with."""


def plain_words(text: str) -> list[bytes]:
    """Lower-case runs of a-z, 0-9 and non-ASCII characters."""
    return text.encode().translate(PLAIN).split()


def spaced_words(text: str) -> list[bytes]:
    """Lower-case (A-Z only) runs of anything but ASCII white space."""
    return text.encode().lower().split()


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(31))) * FACTOR
    return values ^ (values >> np.uint64(29))


def runs(hashed: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` consecutive words; none if there are fewer words."""
    n = len(hashed) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, length, np.uint64)
    for offset in range(length):
        total = total * FACTOR + hashed[offset : offset + n]
    return mix(total)
