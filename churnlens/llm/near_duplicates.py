"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint is cut into segments. If two fingerprints differ in at most d bits, then for radii r
with sum(r + 1) > d some segment differs in at most r bits. So each fingerprint is stored under the
exact value of each segment, and looked up under every value within the segment's radius; the whole
distance is verified on what the table returns. No link is missed.

Groups of near copies would return nearly all their pairs. To avoid that, each fingerprint is first
linked to one member of every table entry it reaches, which joins most of such a group; the full
lookup then returns only pairs that are not yet connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.llm.components import connected_components
from churnlens.llm.storage import stored
from churnlens.operators.skew import never_broadcast

BITS = 64
SEED = 42
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number.

    Words are separated by ASCII white space and A-Z are lower-cased. A bit is set if more than half
    of the shingles' XXH64 hashes set it, repeated shingles counting each time. A text with fewer
    words than a shingle counts as one shingle; without words the fingerprint is 0.
    """
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], stops[:-1] + 1))
    stops = stops[min(shingle, len(words)) - 1:]
    pieces = map(joined.__getitem__, map(slice, starts.tolist(), stops.tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64, len(stops))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    counts = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(stops), bitorder="little").view("<i8")[0])


def add_fingerprints(documents: DataFrame, id_column: str, text_column: str,
                     shingle: int) -> DataFrame:
    """Ids with their ``fingerprint``; a NULL text counts as empty."""
    schema = T.StructType([T.StructField(id_column, documents.schema[id_column].dataType),
                           T.StructField("fingerprint", T.LongType())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or "", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())],
                                             schema.names)

    return documents.select(id_column, text_column).mapInArrow(compute, schema)


def segment_layout(distance: int, segments: int) -> list[tuple[int, int, int]]:
    """(first bit, width, radius) of each segment, so that sum(radius + 1) is distance + 1."""
    spare = distance + 1 - segments
    if spare < 0:
        raise ValueError("use at most distance + 1 segments")
    layout, first = [], 0
    for n in range(segments):
        width = (BITS - first) // (segments - n)
        layout.append((first, width, spare // segments + (n < spare % segments)))
        first += width
    return layout


def segment_value(number: int, first: int, width: int) -> Column:
    """A table key: the value of one segment, marked with the segment's number."""
    value = F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1))
    return value + F.lit(number << width)


def table_keys(layout: list[tuple[int, int, int]]) -> Column:
    """The keys under which a fingerprint is stored."""
    return F.array(*[segment_value(n, first, width) for n, (first, width, _) in enumerate(layout)])


def lookup_keys(layout: list[tuple[int, int, int]]) -> Column:
    """The keys of all segment values within each segment's radius."""
    keys = []
    for n, (first, width, radius) in enumerate(layout):
        value = segment_value(n, first, width)
        flips = [sum(1 << b for b in chosen) for size in range(radius + 1)
                 for chosen in combinations(range(width), size)]
        keys += [value.bitwiseXOR(F.lit(flip)) for flip in flips]
    return F.array(*keys)


def near(a: str, b: str, distance: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance


def fingerprint_groups(fingerprints: DataFrame, distance: int, segments: int) -> DataFrame:
    """Distinct ``fingerprint`` values as ``node``, with the ``component`` each belongs to.

    Spark takes the keys for as small as the fingerprints they come from, although there are dozens for each.
    So the joins are told never to broadcast them.
    """
    layout = segment_layout(distance, segments)
    table = fingerprints.select("fingerprint", F.explode(table_keys(layout)).alias("key"))
    lookups = fingerprints.select("fingerprint", F.explode(lookup_keys(layout)).alias("key"))
    heads = table.groupBy("key").agg(F.min("fingerprint").alias("head"))
    links = (lookups.join(never_broadcast(heads), "key")
             .where((F.col("fingerprint") != F.col("head")) & near("fingerprint", "head", distance))
             .select("fingerprint", "head"))
    first = stored(connected_components(links, "fingerprint", "head"), "first-groups")

    marked = stored(fingerprints.join(first, fingerprints.fingerprint == first.node, "left")
                    .select("fingerprint", F.coalesce("component", "fingerprint").alias("component")),
                    "marked")
    left = marked.select("fingerprint", "component", F.explode(lookup_keys(layout)).alias("key"))
    right = marked.select(F.col("fingerprint").alias("other"), F.col("component").alias("other_component"),
                          F.explode(table_keys(layout)).alias("key"))
    rest = (left.join(never_broadcast(right), (left.key == right.key) & (left.component != right.other_component)
                      & near("fingerprint", "other", distance))
            .select("component", "other_component"))
    second = connected_components(rest, "component", "other_component")
    return (marked.join(second, marked.component == second.node, "left")
            .select(marked.fingerprint.alias("node"),
                    F.coalesce(second.component, marked.component).alias("component")))


def near_duplicate_groups(documents: DataFrame, shingle: int = 4, distance: int = 4,
                          segments: int = 3, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``distance`` bits, and
    ``component_id`` is the smallest id that can be reached over links, the document's own included.
    Exact copies share a fingerprint and cost one lookup together. Empty and NULL texts have
    fingerprint 0, which is linked like any other. Repeated rows and ids stay separate rows; a group
    whose ids are all NULL has a NULL ``component_id``. An empty table gives no rows.

    With more ``segments`` there are fewer lookups for each fingerprint, with fewer segments fewer
    chance matches for each lookup: 3 suit some tens of millions of distinct texts, 2 more.
    """
    found = stored(add_fingerprints(documents, id_column, text_column, shingle), "fingerprints")
    distinct = found.groupBy("fingerprint").agg(F.min(id_column).alias("first_id"))
    groups = stored(fingerprint_groups(distinct.select("fingerprint"), distance, segments), "groups")
    named = distinct.join(groups, distinct.fingerprint == groups.node).select(
        "fingerprint", "component", "first_id")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(smallest, "component").select("fingerprint", "component_id")
    return (found.join(labels, "fingerprint")
            .select(id_column, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))


def keep_one_of_each_group(documents: DataFrame, shingle: int = 4, distance: int = 4,
                           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest id stays.

    Rows with equal ids count as one document. Rows with a NULL id can't be told apart, so all of
    them stay. All columns are kept.
    """
    groups = near_duplicate_groups(documents, shingle, distance, id_column=id_column,
                                   text_column=text_column)
    heads = groups.where(F.col(id_column) == F.col("component_id")).select(id_column)
    kept = documents.join(never_broadcast(stored(heads, "kept")), id_column, "left_semi").dropDuplicates([id_column])
    return kept.unionByName(documents.where(F.col(id_column).isNull()))
