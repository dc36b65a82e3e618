"""Finds secrets such as passwords, access keys and tokens in documents.

Running every rule's pattern over every text is slow, and most texts hold no secret. So each pattern is
first turned into a Boolean query over trigrams: the strings of three characters that a match must
contain. For all trigrams of all rules an index says in which documents they stand. It is kept as one
bit per trigram beside each text, so that intersecting the trigrams' postings is an AND of bits and needs
no shuffle, however many rules there are. The pattern itself runs only over the documents that the query leaves. A rule whose
pattern demands no trigram is run over all of them.

Everything runs in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import batched, product
from re import _constants as regex_names
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_STRINGS = 64
WORD_BITS = 63            # trigrams in one word of the index


@dataclass(frozen=True)
class Rule:
    """A secret's pattern. A match is dropped if its ``group`` has fewer than ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = [
    Rule("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                   r"([A-Za-z0-9+/_.=-]+)", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    # Up to the line that ends the key, or to the end of the text if there is none.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?s:.*?)(?:-----END [A-Z ]*PRIVATE KEY-----|(?!(?s:.)))"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
]

SPANS = "array<struct<start:int,end:int,kind:string>>"


def strings_of(item: tuple) -> set[str] | None:
    """All strings that one element of a parsed pattern matches, or None if there are many."""
    name, value = item
    if name is regex_names.LITERAL:
        return {chr(value).lower()}
    if name is regex_names.IN and all(kind is regex_names.LITERAL for kind, _ in value):
        return {chr(point).lower() for _, point in value}
    if name is regex_names.SUBPATTERN:
        return joined_strings(value[-1])
    if name is regex_names.BRANCH:
        found = [joined_strings(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if name is regex_names.MAX_REPEAT and value[:2] == (0, 1):
        found = joined_strings(value[2])
        return None if found is None else found | {""}
    return None


def joined_strings(items) -> set[str] | None:
    found = {""}
    for item in items:
        more = strings_of(item)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """What a match must contain, in lower case: for every clause, all trigrams of one of its sets.

    Each clause comes from a stretch of the pattern that matches few strings.
    """
    clauses, found = [], {""}

    def close() -> None:
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in found}
        if frozenset() not in sets:
            # A set that holds all of another's trigrams adds nothing to the choice.
            clauses.append({s for s in sets if not any(other < s for other in sets)})

    for item in regex_parser.parse(pattern):
        more = strings_of(item)
        if more is not None and len(found) * len(more) <= MOST_STRINGS:
            found = {a + b for a, b in product(found, more)}
        else:
            close()
            found = more or {""}
    close()
    return clauses


def match_spans(text: Column, rule: Rule) -> Column:
    """Start, end (exclusive, in code points) and kind of the rule's matches, from left to right.

    The text between matches and the matches themselves give the positions.
    """
    steps = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)),
                    F.length).alias("checked"))

    def advance(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + F.coalesce(step["size"], F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(step["checked"] >= rule.least, F.array_append(
            state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(steps, start, advance, lambda state: state["spans"])


def unused_name(documents: DataFrame, name: str) -> str:
    while name in documents.columns:
        name += "_"
    return name


def with_secrets(documents: DataFrame, rules: list[Rule] = RULES, text_column: str = "text",
                 spans_column: str = "spans") -> DataFrame:
    """The documents with ``spans`` added: start, end and kind of every secret, by start.

    Spans at the same start keep the order of the rules. NULL and empty texts have none. A column that
    already has the name of ``spans_column`` is replaced. An empty table stays empty.
    """
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for clauses in queries.values() for sets in clauses for s in sets for t in s})
    index = unused_name(documents, "trigrams")
    text = F.coalesce(F.col(text_column), F.lit(""))
    lower = F.lower(text)

    def posted(word: tuple[str, ...]) -> Column:
        """One bit for each trigram of a word that the text holds."""
        return reduce(lambda a, b: a.bitwiseOR(b), [
            F.when(F.contains(lower, F.lit(t)), F.lit(1 << n)).otherwise(F.lit(0)).cast("long")
            for n, t in enumerate(word)])

    words = list(batched(trigrams, WORD_BITS))
    postings = F.array(*map(posted, words)) if words else F.array().cast("array<long>")

    def holds(wanted: frozenset[str]) -> Column:
        masks = [sum(1 << n for n, t in enumerate(word) if t in wanted) for word in words]
        return reduce(lambda a, b: a & b, [
            F.col(index)[n].bitwiseAND(F.lit(m).cast("long")) == m for n, m in enumerate(masks) if m])

    def candidate(rule: Rule) -> Column:
        return reduce(lambda a, b: a & b, [
            reduce(lambda a, b: a | b, map(holds, sorted(sets, key=sorted))) for sets in queries[rule]], F.lit(True))

    # A rule that demands no trigram reads every text, but takes positions only where it matches.
    found = [F.when(candidate(rule) & F.rlike(text, F.lit(rule.pattern)), match_spans(text, rule))
             .otherwise(F.array().cast(SPANS)) for rule in rules]
    order = F.array(*[F.lit(rule.kind) for rule in rules])

    def compare(a: Column, b: Column) -> Column:
        return F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(
            (F.array_position(order, a["kind"]) - F.array_position(order, b["kind"])).cast("int"))

    return (documents.withColumn(index, postings)
            .withColumn(spans_column, F.array_sort(F.concat(*found), compare)).drop(index))


def masked(text: Column, spans: Column) -> Column:
    """The text with a mark such as ``[secret:hex]`` in place of each span; overlaps get one mark."""
    def advance(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        added = F.concat(state["out"], between, F.lit("[secret:"), span["kind"], F.lit("]"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], added).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(spans, start, advance, lambda state: F.concat(
        state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def mask_secrets(documents: DataFrame, rules: list[Rule] = RULES, text_column: str = "text") -> DataFrame:
    """The documents with every secret in their texts masked; all other columns stay as they are."""
    spans = unused_name(documents, "secrets")
    found = with_secrets(documents, rules, text_column, spans)
    return found.withColumn(text_column, masked(F.col(text_column), F.col(spans))).drop(spans)
