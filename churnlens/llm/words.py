"""Words of many texts at once, as positions and hashes in one array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from churnlens.llm.hashing import StretchHasher, scattered

CHUNK_CHARS = 1 << 20
NEWLINE = 0x0A
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
CODES = scattered(np.arange(256))


def chunks(texts: Iterable[str]) -> Iterator[list[str]]:
    """Lists of texts of about ``CHUNK_CHARS`` characters together."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= CHUNK_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


@dataclass
class Words:
    """The UTF-8 bytes of some texts, each followed by a newline, and the words in them.

    Bytes for which ``separators`` is true part the words.
    """

    texts: list[str]
    separators: np.ndarray

    def __post_init__(self) -> None:
        parts = [t.encode() for t in self.texts]
        self.data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
        self.text_stops = np.cumsum([len(p) + 1 for p in parts])
        self.text_starts = self.text_stops - [len(p) + 1 for p in parts]
        self.in_word = ~self.separators[self.data]
        edges = np.flatnonzero(np.diff(self.in_word, prepend=False))  # the last byte is a newline
        self.starts, self.stops = edges[::2], edges[1::2]
        self.text = np.searchsorted(self.text_starts, self.starts, side="right") - 1

    def hashes(self, hasher: StretchHasher, lower: bool) -> np.ndarray:
        """A hash of every word, with A-Z lower-cased if asked for.

        The hashes are scattered, so that runs of words can be hashed by the same polynomial.
        """
        data = LOWER[self.data] if lower else self.data
        return scattered(hasher(CODES[data], self.starts, self.stops))

    def runs(self, hasher: StretchHasher, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``length`` words within a text."""
        first = np.arange(max(0, len(hashes) - length + 1))
        first = first[self.text[first] == self.text[first + length - 1]]
        return first, hasher(hashes, first, first + length)

    def total(self, of: np.ndarray) -> np.ndarray:
        """For each text, how many of its bytes are marked."""
        return np.add.reduceat(of, self.text_starts, dtype=np.int64)
