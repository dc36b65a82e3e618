"""Bottom-k sketches of documents: small fingerprints that tell how much two texts have in common.

A text's shingles (runs of five words) are hashed, and the ``SIZE`` smallest distinct hashes are kept. Such a
sketch is a fair sample of the distinct shingles. Two sketches together tell the resemblance of their texts
and how much of one is contained in the other; one alone tells how many distinct shingles there are. The
sketch of a whole is the merged sketch of its parts: long texts are read in parts, and rows can be merged.

Everything runs in Spark expressions. Words are parted by ASCII white space; case does not count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
SHINGLE = 5
PART_CHARS = 1 << 15
SPACE = r"[\x20\x09-\x0D]"
# Parts of a text that end with a word: as many characters as allowed, or a single longer word.
PART = rf"(?s)[^\x20\x09-\x0D].{{0,{PART_CHARS}}}(?={SPACE}|$)|[^\x20\x09-\x0D]+"
SMALLEST, LARGEST = -(1 << 63), (1 << 63) - 1


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def shingle_hashes(words: Column, further: Column, shingle: int) -> Column:
    """Hashes of the shingles that begin in ``words``; the last ones end in the ``further`` words."""
    def hashes(words: Column, every: Column) -> Column:
        begins = F.least(F.size(words), F.greatest(F.size(every) - shingle + 1, F.lit(0)))
        return F.transform(F.slice(every, F.lit(1), begins), lambda _, i: F.xxhash64(
            *[F.get(every, i + n) for n in range(shingle)]))

    return let(words, lambda w: let(F.transform(F.concat(w, further), lambda x: F.xxhash64(x)),
                                    lambda every: hashes(w, every)))


def words_of(text: Column, most: int = -1) -> Column:
    return F.array_remove(F.split(text, f"{SPACE}+", most), "")


def sketch(text: Column, size: int = SIZE, shingle: int = SHINGLE) -> Column:
    """The sketch of a text: up to ``size`` hashes, ascending.

    A text with fewer words than a shingle is one shingle; without words, or NULL, its sketch is empty.
    """
    def of_parts(parts: Column) -> Column:
        def further(place: Column) -> Column:
            # Every part of a long text has a word at least.
            after = F.transform(F.slice(parts, place + 2, shingle - 1), lambda p: F.slice(
                words_of(p, shingle), 1, shingle - 1))
            return F.slice(F.flatten(after), 1, shingle - 1)

        found = F.transform(parts, lambda part, place: smallest(
            shingle_hashes(words_of(part), further(place), shingle), size))
        return let(found, lambda f: F.when(F.size(f) == 1, f[0]).otherwise(smallest(F.flatten(f), size)))

    def or_whole(found: Column, parts: Column) -> Column:
        whole = let(F.flatten(F.transform(parts, words_of)), lambda words: F.when(
            F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(found))
        return F.when(F.size(found) > 0, found).otherwise(whole)

    parts = let(F.lower(F.coalesce(text, F.lit(""))), lambda t: F.when(
        F.length(t) <= PART_CHARS, F.array(t)).otherwise(F.regexp_extract_all(t, F.lit(PART), F.lit(0))))
    return let(parts, lambda p: let(of_parts(p), lambda found: or_whole(found, p)))


def reach(sketched: Column, size: int) -> Column:
    """Up to this hash the sketch holds every shingle of its text."""
    return F.when(F.size(sketched) < size, F.lit(LARGEST)).otherwise(F.element_at(sketched, -1))


def shared_range(a: Column, b: Column, size: int, use: Callable[[Column, Column], Column]) -> Column:
    """``use`` of both sketches, as far as both are complete."""
    return let(F.least(reach(a, size), reach(b, size)), lambda end: use(
        F.filter(a, lambda h: h <= end), F.filter(b, lambda h: h <= end)))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of both texts' distinct shingles that are in both; 1 for two empty texts.

    Exact if both have fewer than ``size`` distinct shingles.
    """
    return shared_range(a, b, size, lambda a, b: F.coalesce(F.try_divide(
        F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))), F.lit(1.0)))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's distinct shingles that are in the second too; 1 if it has none.

    NULL if the first text is so much smaller that none of its hashes can be compared.
    """
    return shared_range(a, b, size, lambda x, y: F.when(F.size(a) == 0, 1.0).otherwise(
        F.try_divide(F.size(F.array_intersect(x, y)), F.size(x))))


def distinct_shingles(sketched: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles of a text, exact below ``size``."""
    part = (F.element_at(sketched, -1).cast("double") - SMALLEST) / 2.0 ** 64
    return F.when(F.size(sketched) < size, F.size(sketched).cast("double")).otherwise((size - 1) / part)


def merge_sketches(parts: DataFrame, keys: list[str], sketch_column: str = "sketch", size: int = SIZE) -> DataFrame:
    """One sketch for each value of the keys, as if its rows were one text (without shingles across rows).

    However many rows a key has, each task passes on ``size`` of its hashes at most. Rows with an empty or
    NULL sketch add nothing; a key that has only such rows keeps an empty sketch. NULL is a key like any other.
    """
    by = [F.col(k).alias(f"key{n}") for n, k in enumerate(keys)]
    names = [f"key{n}" for n in range(len(keys))]
    hashes = parts.select(*by, F.explode_outer(sketch_column).alias("hash")).distinct()
    order = Window.partitionBy(*names).orderBy(F.col("hash").asc_nulls_last())
    least = hashes.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    merged = least.groupBy(*names).agg(F.sort_array(F.collect_list("hash")).alias(sketch_column))
    return merged.select(*[F.col(n).alias(k) for n, k in zip(names, keys)], sketch_column)


def written(sketched: Column) -> Column:
    """A sketch as text: 16 hex digits for each hash."""
    return F.array_join(F.transform(sketched, lambda h: F.lpad(F.hex(h), 16, "0")), "")
