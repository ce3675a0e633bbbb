"""Token ids of many texts at once, encoding each different piece of text once.

A byte-pair tokenizer first cuts a text into words and signs and then merges
bytes within each. No word continues where white space follows another
character, nor where an ASCII letter is followed by another ASCII character, so
texts can be cut there and the parts encoded apart. Parts repeat: they are told
apart by hashes, computed straight from the bytes, and looked up in sorted
arrays, which take about 20 bytes a part.
"""

from __future__ import annotations

import os
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidemark.llm.text_hashes import SPACES, span_hashes, text_bytes

SEGMENT = 1 << 22
ASCII = np.arange(256) < 128
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
#: First bytes of two-, three- and four-byte characters none of which is white space.
SOLID_LEADS = [np.isin(np.arange(256), range(*r)) for r in ((0xC3, 0xE0), (0xE4, 0xF0), (0xF0, 0xF8))]


@cache
def encoder_of(tokenizer_path: str) -> PieceEncoder:
    """One encoder per Python process, kept between tasks."""
    return PieceEncoder(tokenizer_path)


class PieceEncoder:
    """Encodes texts as the tokenizer does, without added tokens.

    The table starts anew when it holds ``limit`` token ids, which bounds its
    memory and changes no result.
    """

    def __init__(self, path: str, limit: int = 6_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        normalizer = self.tokenizer.normalizer
        self.fold = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.breaks = ASCII & ~LETTERS
        for token in self.tokenizer.get_added_tokens_decoder().values():  # these are found in texts as a whole
            octets = np.frombuffer(token.content.encode(), np.uint8)
            self.breaks[octets[1:][LETTERS[octets[:-1]]]] = False
        self.forget()

    def forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.first, self.size = np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and how many each text has."""
        octets, edges = text_bytes(texts)
        starts = self._cuts(octets, edges)
        ends = np.append(starts[1:], len(octets))
        ids, sizes = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        low = 0
        while low < len(starts):
            high = max(low + 1, int(np.searchsorted(ends, starts[low] + SEGMENT, "right")))
            found = self._encode_pieces(octets[starts[low] : ends[high - 1]], starts[low:high] - starts[low], ends[low:high] - starts[low])
            ids.append(found[0])
            sizes.append(found[1])
            low = high
        before = np.append(0, np.cumsum(np.concatenate(sizes)))
        return np.concatenate(ids), np.diff(before[np.searchsorted(starts, edges)])

    def _cuts(self, octets: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Where pieces start."""
        solid = ~SPACES[octets] & (octets > 32) & (octets < 127)
        for width, leads in enumerate(SOLID_LEADS, 2):
            solid[width - 1 :] |= leads[octets[: len(octets) - width + 1]]
        cut = np.zeros(len(octets) + 1, bool)
        cut[1:-1] = (solid[:-1] & SPACES[octets[1:]]) | (LETTERS[octets[:-1]] & self.breaks[octets[1:]])
        cut[edges] = True
        return np.flatnonzero(cut[:-1])

    def _encode_pieces(self, octets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pieces, example, back = np.unique(span_hashes(octets, starts, ends, self.fold), return_index=True, return_inverse=True)
        if len(self.ids) > self.limit:
            self.forget()
        place = np.searchsorted(self.known, pieces)
        new = np.flatnonzero(np.append(self.known, 0)[place] != pieces) if len(self.known) else np.arange(len(pieces))
        if len(new):
            self._learn(pieces[new], place[new], [octets[starts[i] : ends[i]].tobytes().decode() for i in example[new]])
            place = np.searchsorted(self.known, pieces)
        first, size = self.first[place][back], self.size[place][back]
        shift = np.repeat(first - np.cumsum(size) + size, size)
        return self.ids[shift + np.arange(len(shift))], size

    def _learn(self, pieces: np.ndarray, place: np.ndarray, texts: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        self.known = np.insert(self.known, place, pieces)
        self.first = np.insert(self.first, place, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, place, size)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum())))
