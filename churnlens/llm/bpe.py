"""Byte-level BPE ids for whole texts, the same as the tokenizers library gives, but faster.

Byte-level BPE first splits a text into pieces (a word with the space before it, a number, a run
of punctuation, white space) and merges inside each piece. Natural text repeats its pieces, so
the splitting is done with array operations over a whole batch of texts and the library's model
runs once for each distinct piece; its ids are kept for the pieces to come.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

from churnlens.llm.hashing import StretchHasher, scattered

LETTER, NUMBER, OTHER, SPACE, END = range(5)

# Code points with Unicode's White_Space property, as ranges (first, last).
WHITE_SPACE = [(0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
               (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F),
               (0x3000, 0x3000)]

CHUNK_CHARS = 1 << 20
MAX_PIECES = 1_000_000


def character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for point in range(sys.maxunicode + 1):
        major = unicodedata.category(chr(point))[0]
        if major == "L":
            table[point] = LETTER
        elif major == "N":
            table[point] = NUMBER
    for first, last in WHITE_SPACE:
        table[first:last + 1] = SPACE
    return table


def byte_characters() -> dict[int, str]:
    """The printable character by which a byte-level vocabulary writes each byte.

    Bytes that print in Latin-1 stand for themselves; the others take the characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(rest)}


class PieceEncoder:
    """Encodes texts by the tokenizer file at ``path`` without adding special tokens.

    Pieces are recognised by a 64-bit hash of their characters; at most ``max_pieces`` are kept.
    Texts holding one of the tokenizer's special tokens go through the library as a whole.
    """

    def __init__(self, path: str, max_pieces: int = MAX_PIECES):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.classes = character_classes()
        self.codes = scattered(np.arange(sys.maxunicode + 1))
        self.bytes = byte_characters()
        self.max_pieces = max_pieces
        self.hashes = StretchHasher()
        self.forget()

    def forget(self) -> None:
        self.keys = np.empty(0, np.uint64)       # hashes of known pieces, ascending
        self.slots = np.empty(0, np.int64)       # where each of them stands in ``ends``
        self.ends = np.zeros(1, np.int64)        # the ids of piece k: ids[ends[k]:ends[k + 1]]
        self.ids = np.empty(0, np.uint32)

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        batch: list[str] = []
        size = 0
        for text in texts:
            if len(text) > CHUNK_CHARS or any(s in text for s in self.special):
                yield from self.encode_batch(batch)
                batch, size = [], 0
                yield self.encode_alone(text)
                continue
            batch.append(text)
            size += len(text)
            if size > CHUNK_CHARS:
                yield from self.encode_batch(batch)
                batch, size = [], 0
        yield from self.encode_batch(batch)

    def encode_alone(self, text: str) -> np.ndarray:
        """A text with special tokens, or a very long one, which is cut where a word starts."""
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        parts, start = [], 0
        while len(text) - start > CHUNK_CHARS:
            cut = start + CHUNK_CHARS
            while cut < len(text) and not (text[cut] == " " and text[cut - 1].isalpha()
                                           and text[cut + 1:cut + 2].isalpha()):
                cut += 1
            parts.append(text[start:cut])
            start = cut
        return np.concatenate([ids for part in [*parts, text[start:]]
                               for ids in self.encode_batch([part])])

    def piece_starts(self, points: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """Positions at which a piece starts; the mark after each text is a piece of its own."""
        before = np.concatenate(([END], kind[:-1]))
        after = np.concatenate((kind[1:], [END]))
        word = kind <= OTHER
        blank = (points == 0x20) & (kind == SPACE)
        joined = np.concatenate(([False], blank[:-1]))
        start = (kind != before) & ~(word & joined)
        # White space before a word leaves its last character to that word.
        start |= (kind == SPACE) & (after <= OTHER)
        start |= kind == END
        # English contractions are pieces of their own where a piece starts at the apostrophe.
        marks = np.flatnonzero((points == 0x27) & start & (after == LETTER))
        if len(marks):
            padded = np.concatenate((points, np.zeros(3, points.dtype)))
            one, two = padded[marks + 1], padded[marks + 2]
            short = np.isin(one, [ord(c) for c in "stmd"])
            long = np.zeros(len(marks), bool)
            for pair in ("re", "ve", "ll"):
                long |= (one == ord(pair[0])) & (two == ord(pair[1]))
            for found, length in ((marks[short], 2), (marks[long], 3)):
                start[found + 1] = False
                rest = found + length
                rest = rest[rest < len(kind)]
                start[rest[kind[rest] == LETTER]] = True
        return np.flatnonzero(start)

    def learn(self, pieces: list[str], hashes: np.ndarray) -> None:
        """Run the library's model on new pieces, given by ascending hash, and keep their ids."""
        model, names = self.tokenizer.model, self.bytes
        found = [[t.id for t in model.tokenize(p.encode().decode("latin-1").translate(names))]
                 for p in pieces]
        ends = np.cumsum([len(x) for x in found]) + self.ends[-1]
        slots = np.arange(len(found)) + len(self.ends) - 1
        self.ids = np.concatenate((self.ids, np.array([i for x in found for i in x], np.uint32)))
        self.ends = np.concatenate((self.ends, ends))
        at = np.searchsorted(self.keys, hashes)
        self.keys = np.insert(self.keys, at, hashes)
        self.slots = np.insert(self.slots, at, slots)

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        if not texts:
            return []
        joined = "\n".join(texts) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        marks = np.cumsum([len(t) + 1 for t in texts]) - 1
        kind = self.classes[points]
        kind[marks] = END
        starts = self.piece_starts(points, kind)

        stops = np.append(starts[1:], len(points))
        hashes = self.hashes(self.codes[points], starts, stops)
        is_mark = kind[starts] == END
        hashes[is_mark] = 0

        codes, distinct = pd.factorize(hashes)
        order = np.argsort(distinct)  # looked up in ascending order, which is far quicker
        distinct = distinct[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        codes = place[codes]
        first = np.empty(len(distinct), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        if len(self.keys) + len(distinct) > self.max_pieces:
            self.forget()
        known = np.zeros(len(distinct), bool)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, distinct), len(self.keys) - 1)
            known = self.keys[at] == distinct
        new = np.flatnonzero(~known)
        if len(new):
            spans = zip(starts[first[new]].tolist(), stops[first[new]].tolist(),
                        is_mark[first[new]].tolist())
            self.learn(["" if mark else joined[a:b] for a, b, mark in spans], distinct[new])
        slots = self.slots[np.searchsorted(self.keys, distinct)][codes]

        lengths = self.ends[slots + 1] - self.ends[slots]
        stops = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.ends[slots] - stops + lengths, lengths)
                       + np.arange(stops[-1] if len(stops) else 0)]
        return np.split(ids, stops[is_mark][:-1])


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The encoder of this Python process for a tokenizer file; its known pieces serve all tasks."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
