"""Hashes of words and of every run of consecutive words, computed with numpy."""

from __future__ import annotations

from functools import cache

import numpy as np
import xxhash

MULTIPLIER = 0x9E3779B97F4A7C15


class WordHashes(dict):
    """64-bit hashes by word. The table starts anew at ``limit`` words."""

    limit = 100_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@cache
def known_words() -> WordHashes:
    return WordHashes()


def split_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space."""
    return (text or "").encode().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(known_words().__getitem__, words), np.uint64, len(words))


@cache
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    factors = np.full((2, size), base, np.uint64)
    factors[1] = pow(base, -1, 1 << 64)
    factors[:, 0] = 1
    up, down = np.cumprod(factors, axis=1)
    return up, down


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of the values over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, length: int, base: int = MULTIPLIER) -> np.ndarray:
    """A hash for each run of ``length`` words, by the run's first word.

    Words are the digits of a number in ``base``, so a run's number is a
    difference of running sums, divided by the base's power where it starts.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    up, down = _powers(base, 1 << max(10, int(len(hashes)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)])])
    return mixed((sums[length:] - sums[:-length]) * down[:n])
