"""Packs documents, in their order, into token sequences of a fixed length.

The token stream of the documents is cut into sequences. Cuts may fall at the end of a document
(free), at the end of a sentence (a small penalty) or, so that long stretches without a sentence
end stay feasible, at regular places inside a sentence (a large penalty). Dynamic programming picks
the cuts with the least padding plus penalties. The padding of a sequence is linear in the position
of its first token, so the best predecessor of each cut is the minimum of a sliding window, which a
monotone queue keeps at hand: the time is linear in the number of possible cuts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from churnlens.llm.bpe import PieceEncoder, encoder

SENTENCE_CUT = 8.0    # in tokens of padding
INNER_CUT = 256.0
INNER_STEP = 64       # distance of possible cuts inside sentences
BLOCK_TOKENS = 1 << 20


def best_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> np.ndarray:
    """Choose cuts among ascending ``places`` (the first is 0, the last the end of the stream).

    No two neighbouring cuts lie more than ``window`` apart; gaps between places must not either.
    Minimises the sum over sequences of ``window`` minus length, plus the penalties of the cuts.
    """
    position, penalty = places.tolist(), penalties.tolist()
    key = [0.0] * len(position)       # cost up to a cut, plus its position
    previous = [0] * len(position)
    queue = deque([0])
    for j in range(1, len(position)):
        here = position[j]
        while here - position[queue[0]] > window:
            queue.popleft()
        best = queue[0]
        previous[j] = best
        value = key[j] = key[best] + window + penalty[j]
        while queue and key[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    chosen = [len(position) - 1]
    while chosen[-1]:
        chosen.append(previous[chosen[-1]])
    return places[chosen[::-1]]


def sentence_marks(tokens: PieceEncoder) -> tuple[np.ndarray, np.ndarray]:
    """For each id: whether its text ends a sentence or line, and whether it can start the next."""
    size = tokens.tokenizer.get_vocab_size()
    ends, begins = np.zeros(size, bool), np.zeros(size, bool)
    space, newline = tokens.bytes[0x20], tokens.bytes[0x0A]
    for text, number in tokens.tokenizer.get_vocab().items():
        ends[number] = text[-1:] in (".", "!", "?", newline)
        begins[number] = text[:1] in (space, newline) or newline in text
    return ends, begins


class Packer:
    """Packs a stream of documents block by block; the last sequence of a block stays open."""

    def __init__(self, tokens: PieceEncoder, window: int, end_id: int):
        self.window, self.end_id = window, end_id
        self.ends, self.begins = sentence_marks(tokens)
        self.names: list = []                      # of the documents in the block
        self.parts: list[np.ndarray] = []          # their ids
        self.skipped: list[int] = []               # ids that earlier sequences took from each
        self.totals: list[int] = []
        self.held = 0
        self.sequences = 0

    def add(self, name, ids: np.ndarray) -> None:
        self.names.append(name)
        self.parts.append(np.append(ids, np.uint32(self.end_id)))
        self.skipped.append(0)
        self.totals.append(len(ids) + 1)
        self.held += len(ids) + 1

    def cut(self, last: bool) -> dict[str, list | np.ndarray] | None:
        """Pack what is held and return its pieces; unless ``last``, keep the final sequence."""
        if not self.parts:
            return None
        ids = np.concatenate(self.parts)
        lengths = np.array([len(p) for p in self.parts])
        stops = np.cumsum(lengths)
        starts = stops - lengths

        penalty = np.full(len(ids) + 1, np.inf)
        penalty[::min(INNER_STEP, self.window)] = INNER_CUT
        inside = np.flatnonzero(self.ends[ids[:-1]] & self.begins[ids[1:]]) + 1
        penalty[inside] = SENTENCE_CUT
        penalty[0] = 0
        penalty[stops] = 0
        places = np.flatnonzero(penalty < np.inf)
        cuts = best_cuts(places, penalty[places], self.window)
        if not last and len(cuts) > 2:
            cuts = cuts[:-1]
        end = int(cuts[-1])

        edges = np.union1d(cuts, starts[starts < end])
        at, size = edges[:-1], np.diff(edges)
        document = np.searchsorted(starts, at, side="right") - 1
        sequence = np.searchsorted(cuts, at, side="right") - 1
        skipped = np.array(self.skipped)
        out = {
            "document": [self.names[d] for d in document.tolist()],
            "start": at - starts[document] + skipped[document],
            "length": size,
            "doc_tokens": np.array(self.totals)[document],
            "sequence": sequence + self.sequences,
            "offset": at - cuts[sequence],
            "ids": ids[:end].astype("<u4"),
        }
        self.sequences += len(cuts) - 1

        keep = int(np.searchsorted(stops, end, side="right"))
        self.names, self.totals = self.names[keep:], self.totals[keep:]
        self.parts, self.skipped = self.parts[keep:], self.skipped[keep:]
        if self.parts and (used := end - int(starts[keep])) > 0:
            self.parts[0] = self.parts[0][used:]
            self.skipped[0] += used
        self.held = len(ids) - end
        return out


def pack_documents(documents: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Sequences of at most ``window`` tokens, as one row for each piece of a document.

    A document is its text's ids followed by ``end_id``; a NULL text counts as empty, so every row
    has at least one piece, repeated rows and NULL ids included. Columns: the document's id,
    ``start`` (ids of the document before the piece), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (of the piece in its sequence) and ``ids`` (little-endian unsigned 32-bit numbers).
    Other columns of the input are not used. Each partition of the input is packed by itself in its
    order, without a shuffle; only its last sequence can hold much padding. An empty table gives
    no rows.
    """
    name = documents.schema[id_column]
    schema = T.StructType([
        T.StructField(id_column, name.dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
        T.StructField("ids", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_path)
        packer = Packer(tokens, window, end_id)
        first = TaskContext.get().partitionId() << 40
        kind = None

        def rows(found):
            edges = np.concatenate(([0], np.cumsum(found["length"]))) * 4
            binary = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [
                None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(found["ids"])])
            return pa.RecordBatch.from_arrays(
                [pa.array(found["document"], kind), pa.array(found["start"], pa.int64()),
                 pa.array(found["length"], pa.int64()), pa.array(found["doc_tokens"], pa.int64()),
                 pa.array(found["sequence"] + first, pa.int64()),
                 pa.array(found["offset"], pa.int64()), binary], schema.names)

        for batch in batches:
            kind = batch.schema.field(0).type
            texts = (t.as_py() or "" for t in batch.column(1))
            for doc, ids in zip(batch.column(0).to_pylist(), tokens.encode(texts), strict=True):
                packer.add(doc, ids)
                if packer.held >= BLOCK_TOKENS and (found := packer.cut(last=False)):
                    yield rows(found)
        if found := packer.cut(last=True):
            yield rows(found)

    return documents.select(id_column, text_column).mapInArrow(pack, schema)
