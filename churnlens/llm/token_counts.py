"""Counts unigram-tokenizer pieces without building them.

A unigram tokenizer cuts each word into the vocabulary pieces with the greatest total score. To know
how many pieces that gives, it is enough to carry the best score and its piece count along the word:
an Aho-Corasick automaton lists the vocabulary pieces that end at each character, the longest first,
and a piece replaces the best so far only if its score is strictly greater. That is the tie rule of
the tokenizers library's unigram model, whose counts these are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

WORD_MARK = "▁"
UNKNOWN_PENALTY = 10.0
MAX_WORDS = 500_000


def unigram_vocabulary(model_path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file with unigram scores, by id.

    Files whose scores are merge ranks (0, -1, -2, ...) get log-probabilities by Zipf's law: the
    piece of rank r has a probability in proportion to 1 / (r + 1). Control pieces score 0.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    pieces = range(model.get_piece_size())
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in pieces]
    scores = [model.get_score(i) for i in pieces]
    plain = [s for s, x in zip(scores, special, strict=True) if not x]
    if plain and min(plain) <= -len(plain) / 2:
        total = math.log(sum(1 / (n + 1) for n in range(len(plain))))
        scores = [0.0 if x else -math.log(1 - s) - total for s, x in zip(scores, special, strict=True)]
    return [(model.id_to_piece(i), scores[i]) for i in pieces]


class WordCounts(dict):
    """Piece counts of words, computed when first asked for."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        size = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        for last, piece in self.automaton.iter(word):
            ending[last + 1].append(piece)
        best, counts = [0.0] * (size + 1), [0] * (size + 1)
        for end in range(1, size + 1):
            top, count, single = -math.inf, 0, False
            for length, score in ending[end]:
                single |= length == 1
                if (score := best[end - length] + score) > top:
                    top, count = score, counts[end - length] + 1
            # A character that is no piece counts as its bytes.
            if not single and (score := best[end - 1] + self.unknown) > top:
                top, count = score, counts[end - 1] + len(word[end - 1].encode())
            best[end], counts[end] = top, count
        self[word] = counts[size]
        return counts[size]

    def count(self, text: str) -> int:
        """Pieces of a text whose words each begin with the mark for the space before them."""
        if not text:
            return 0
        text = text.replace(" ", WORD_MARK)
        words = text.removeprefix(WORD_MARK).split(WORD_MARK)
        return sum(map(self.__getitem__, [WORD_MARK + word for word in words]))


def count_tokens(documents: DataFrame, model_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``n_tokens`` of every whole text under the vocabulary file at ``model_path``.

    An empty or NULL text has 0 tokens. Repeated rows and NULL ids stay; other columns are not used.
    """
    schema = T.StructType([T.StructField(id_column, documents.schema[id_column].dataType),
                           T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(unigram_vocabulary(model_path))
        for batch in batches:
            found = [counts.count(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())],
                                             schema.names)

    return documents.select(id_column, text_column).mapInArrow(count, schema)
