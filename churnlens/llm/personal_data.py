"""Finds personal data by expanding anchors.

An Aho-Corasick automaton finds the few places where personal data can stand: at-signs, plus signs
before a digit, digits, address schemes and words that announce an account. At each anchor a small
parser for that kind finds the exact boundaries to both sides and validates what lies between.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

KINDS = ["email", "ip", "card", "phone", "url", "account"]
DIGITS = "0123456789"
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SCHEMES = ["http://", "https://", "ftp://"]
ADDRESS = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+(?::[0-9]+)?(?:[/?#][^\s<>\"']*)?")
ACCOUNT_WORDS = ["iban", "account", "acct", "passport", "ssn"]
ANNOUNCED = re.compile(r"(?: ?(?:no|nr|number)\b\.?)?[ :#]{1,3}")
# A number goes on as long as its words have a digit.
GROUP = r"(?=[A-Za-z-]*[0-9])[A-Za-z0-9]+(?:-[A-Za-z0-9]+)*"
NUMBER = re.compile(rf"{GROUP}(?: {GROUP})*")
# Characters of an IBAN by country.
IBAN_LENGTHS = {code[:2]: int(code[2:]) for code in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 ES24 FI18 FO18 FR27 "
    "GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IS26 IT27 JO30 KW30 KZ20 LB28 LI21 LT20 LU20 LV21 MC27 MD24 "
    "ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SE24 SI19 SK24 SM27 TN24 TR26 UA29 "
    "VG24 XK20").split()}

Parser = Callable[[str, int, int], tuple[int, int, bool] | None]


def luhn(digits: str) -> bool:
    """Whether the check digit at the end of a card number is right."""
    double = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in double)) % 10 == 0


def email(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """``at`` is an at-sign; the local part reaches left as far as ``free``."""
    start = at
    while start > free and text[start - 1] in LOCAL_PART:
        start -= 1
    domain = DOMAIN.match(text, at + 1)
    return (start, domain.end(), True) if domain and start < at else None


def starts_number(text: str, at: int, free: int) -> bool:
    return at == free or text[at - 1] not in DIGITS


def ip(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = IP.match(text, at) if starts_number(text, at, free) else None
    return found and (at, found.end(), all(int(p[-4:]) <= 255 and not p[:-4].strip("0")
                                           for p in found.groups()))


def card(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = CARD.match(text, at)
    if not found:
        return None
    digits = found[0].replace(" ", "").replace("-", "")
    return at, found.end(), 16 <= len(digits) <= 19 and luhn(digits)


def phone(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """``at`` is the first digit after a plus sign."""
    found = PHONE.match(text, at - 1) if at > free else None
    return found and (at - 1, found.end(), 8 <= sum(c in DIGITS for c in found[0]) <= 15)


def url(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """``at`` is the last slash of a scheme."""
    found = ADDRESS.match(text, at + 1)
    start = max(at + 1 - len(scheme) for scheme in SCHEMES if text.endswith(scheme, 0, at + 1))
    return (start, found.end(), True) if found and start >= free else None


def iban_end(text: str, at: int) -> int | None:
    """Where the IBAN that begins at ``at`` ends, if its length and check digits are right."""
    size = IBAN_LENGTHS.get(text[at:at + 2].upper())
    found = size and re.compile(rf"[A-Za-z0-9](?: ?[A-Za-z0-9]){{{size - 1}}}(?![A-Za-z0-9])").match(text, at)
    if not found:
        return None
    code = found[0].replace(" ", "").upper()
    return found.end() if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1 else None


def account(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """``at`` is the last letter of an announcing word; the span is the number after it."""
    announced = ANNOUNCED.match(text, at + 1)
    if not announced:
        return None
    start = announced.end()
    if end := iban_end(text, start):
        return start, end, True
    found = NUMBER.match(text, start)
    return found and (start, found.end(), sum(c in DIGITS for c in found[0]) >= 6 and len(found[0]) <= 34)


def anchors() -> ahocorasick.Automaton:
    """Anchors with the parsers to run there, as (kind, parser) pairs."""
    found = {"@": [("email", email)]}
    found |= {d: [("ip", ip), ("card", card)] for d in DIGITS}
    found |= {f"+{d}": [("phone", phone)] for d in DIGITS}
    found |= {scheme: [("url", url)] for scheme in SCHEMES}
    found |= {form: [("account", account)] for word in ACCOUNT_WORDS
              for form in (word, word.upper(), word.capitalize())}
    automaton = ahocorasick.Automaton()
    for anchor, parsers in found.items():
        automaton.add_word(anchor, parsers)
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind and start; spans of one kind never overlap.

    A stretch that has the form of a kind but fails its validation is dropped as a whole.
    """
    free = dict.fromkeys(KINDS, 0)
    spans: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    for at, parsers in automaton.iter(text):
        for kind, parse in parsers:
            if at >= free[kind] and (found := parse(text, at, free[kind])):
                start, free[kind], valid = found
                if valid:
                    spans[kind].append((kind, start, free[kind]))
    return [span for kind in KINDS for span in spans[kind]]


def find_personal_data(documents: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """One row per document with ``spans``: kind, start, end (exclusive, code points) and value.

    Kinds: email, ip, card, phone, url and account, sorted in this order and by start. A NULL or
    empty text has no spans. Repeated rows and NULL ids stay; other columns are not used.
    """
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                         T.StructField("end", T.LongType()), T.StructField("value", T.StringType())])
    schema = T.StructType([T.StructField(id_column, documents.schema[id_column].dataType),
                           T.StructField("spans", T.ArrayType(span))])
    form = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("value", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in batches:
            found = []
            for value in batch.column(1):
                text = value.as_py() or ""
                found.append([{"kind": k, "start": a, "end": b, "value": text[a:b]}
                              for k, a, b in find_spans(text, automaton)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, form)], schema.names)

    return documents.select(id_column, text_column).mapInArrow(scan, schema)
