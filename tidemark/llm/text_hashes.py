"""Hashes of all words of many texts at once, straight from their bytes.

The bytes of a word are digits of a number in a fixed odd base, so the number is
a difference of running sums, divided by the base's power where the word starts.
Every step is a numpy operation over a megabyte of text; no word becomes a
Python object, and words of any length cost the same per byte.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from tidemark.llm.words import MULTIPLIER, mixed

SEGMENT = 1 << 20
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


@cache
def _digits(fold: bool) -> np.ndarray:
    """A digit for each byte; with ``fold``, A-Z have those of a-z."""
    digits = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))
    if fold:
        digits[65:91] = digits[97:123]
    return digits


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    factors = np.full((2, SEGMENT), MULTIPLIER, np.uint64)
    factors[1] = pow(MULTIPLIER, -1, 1 << 64)
    factors[:, 0] = 1
    up, down = np.cumprod(factors, axis=1)
    return up, down


def span_hashes(octets: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of the bytes between each start and end, both rising. With
    ``fold``, A-Z count as a-z."""
    digits = _digits(fold)
    power = np.array([pow(MULTIPLIER, -s, 1 << 64) for s in range(0, len(octets) + 1, SEGMENT)], np.uint64)
    value = _running_sums(octets, ends, digits) - _running_sums(octets, starts, digits)
    return mixed(value * power[starts // SEGMENT] * _powers()[1][starts % SEGMENT])


def _running_sums(octets: np.ndarray, places: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """The sum of all digits before each of the rising ``places``."""
    up, _ = _powers()
    sums, before = np.zeros(len(places), np.uint64), np.uint64(0)
    for start in range(0, len(octets), SEGMENT):
        part = octets[start : start + SEGMENT]
        power = np.uint64(pow(MULTIPLIER, start, 1 << 64))
        total = np.cumsum(digits[part] * up[: len(part)]) * power + before
        low, high = np.searchsorted(places, (start, start + len(part)), "right")
        sums[low:high] = total[places[low:high] - start - 1]
        before = total[-1]
    return sums


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, without copying them where possible, and
    where each text starts, then the end. NULL texts count as empty ones."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]], edges - edges[0]


def text_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words of all texts in order, with A-Z in lower
    case, and the number of words of each text. Words are runs of characters
    other than ASCII white space; a NULL text has none."""
    octets, edges = text_bytes(texts)
    solid = ~SPACES[octets]
    apart = np.ones(len(octets) + 1, bool)
    apart[1:-1] = ~(solid[1:] & solid[:-1])
    apart[edges] = True
    starts, ends = np.flatnonzero(solid & apart[:-1]), np.flatnonzero(solid & apart[1:]) + 1
    return span_hashes(octets, starts, ends), np.diff(np.searchsorted(starts, edges))
