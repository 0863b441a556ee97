"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs and dots
before digits, digits, ``://`` and cues such as IBAN. A small parser for each
kind expands an anchor to the whole value and checks it. Matches of one kind
do not overlap, and a value that fails its check is passed over whole; of an IBAN
only its first four characters are, since nothing tells where a wrong one ends.

``email``; ``ip`` (four numbers up to 255); ``card`` (13 to 19 digits that pass
the Luhn check); ``phone`` (plus sign, 9 to 15 digits); ``login`` (an address
with a user name before its host); ``account`` (an account number after its
cue; IBANs must pass their check digits).

Defined results: a null or empty text has no spans; texts are scanned whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplake.llm.spans import Span, span_digests

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "login", "account"]
ACCOUNT_CUES = ["iban", "account", "acct", "konto", "cuenta", "compte"]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGITS = frozenset("0123456789")
LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
FOUR_NUMBERS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
USER_AND_HOST = re.compile(r"[^\s/@:]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+")
ACCOUNT = re.compile(r"(?:[\x20]?(?:no|nr|number)\b\.?)?[\x20]?[:#=]?[\x20]?"
                     r"([A-Z]{2}[0-9]{2}(?:[\x20]?[A-Z0-9]){6,30}|[0-9][0-9-]{6,}[0-9])", re.I | re.A)
#: Characters of an IBAN by country.
IBAN_LENGTHS = {country: int(length) for length, countries in {
    "15": "NO", "16": "BE", "18": "DK FI FK FO GL NL SD", "19": "MK SI",
    "20": "AT BA EE KZ LT LU MN XK", "21": "CH HR LI LV",
    "22": "BG BH CR DE GB GE IE ME RS VA", "23": "AE GI IL IQ OM SO TL",
    "24": "AD CZ ES MD PK RO SA SE SK TN VG", "25": "LY PT ST", "26": "IS TR",
    "27": "BI DJ FR GR IT MC MR SM", "28": "AL AZ BY CY DO GT HN HU LB NI PL SV",
    "29": "BR EG PS QA UA", "30": "JO KW MU YE", "31": "MT SC", "32": "LC", "33": "RU",
}.items() for country in countries.split()}


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def passes_iban(value: str) -> bool:
    moved = value[4:] + value[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def iban_end(text: str) -> int:
    """Where the IBAN at the start of ``text`` ends, or 0 if there is none.

    Words may follow after a space. Where the country's length is not known, an IBAN ends with
    a word, the last one that makes the check digits right.
    """
    ends = [i for i, c in enumerate(text, 1) if c != " "]
    value = text.replace(" ", "").upper()
    length = IBAN_LENGTHS.get(value[:2])
    lengths = [length] if length else [
        n for n in range(len(ends), 9, -1) if text[ends[n - 1]:ends[n - 1] + 1] in ("", " ")]
    return next((ends[n - 1] for n in lengths if n <= len(value) and passes_iban(value[:n])), 0)


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    keys = {"@": "email", "://": "login"}
    for digit in "0123456789":
        keys |= {f".{digit}": "ip", digit: "card", f"+{digit}": "phone"}
    for cue in ACCOUNT_CUES:
        keys |= dict.fromkeys([cue, cue.upper(), cue.capitalize()], "account")
    for key, kind in keys.items():
        found.add_word(key, (kind, len(key)))
    found.make_automaton()
    return found


def _run_start(text: str, end: int, allowed: frozenset, least: int) -> int:
    """Start of the run of ``allowed`` characters that ends before ``end``."""
    while end > least and text[end - 1] in allowed:
        end -= 1
    return end


def find_personal_data(text: str) -> list[Span]:
    """All spans by kind, then start."""
    done = dict.fromkeys(KINDS, 0)  # where the last match of each kind ended
    spans = []
    for last, (kind, length) in _anchors().iter(text):
        at = last + 1 - length
        if at < done[kind]:
            continue
        start, match, valid, end = at, None, True, 0
        if kind == "card":
            if match := CARD.match(text, at):
                digits = match[0].replace(" ", "").replace("-", "")
                valid = 13 <= len(digits) <= 19 and passes_luhn(digits)
        elif kind == "email":
            start = _run_start(text, at, LOCAL_PART, done[kind])
            match = DOMAIN.match(text, at + 1) if start < at else None
        elif kind == "ip":
            start = _run_start(text, at, DIGITS, done[kind])
            if start < at and (match := FOUR_NUMBERS.match(text, start)):
                valid = all(len(n.lstrip("0")) < 4 and int(n) <= 255 for n in match.groups())
        elif kind == "phone":
            if match := PHONE.match(text, at):
                valid = 9 <= sum(c in DIGITS for c in match[0]) <= 15
        elif kind == "login":
            start = _run_start(text, at, LETTERS, done[kind])
            match = USER_AND_HOST.match(text, last + 1) if start < at else None
        elif match := ACCOUNT.match(text, last + 1):
            start = match.start(1)
            if match[1][0] not in DIGITS:
                valid = iban_end(match[1])
                end = start + (valid or 4)
        if match:
            done[kind] = end = end or match.end()
            if valid:
                spans.append((kind, start, end))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and positions of personal data per document."""
    return span_digests(docs, lambda: find_personal_data, BASE_KINDS)


def masked(text: str) -> str:
    """The text with each value replaced by its kind, as in ``<email>``."""
    parts, end = [], 0
    for kind, start, stop in sorted(find_personal_data(text), key=lambda s: (s[1], -s[2])):
        if start >= end:
            parts += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with masked texts and all columns; null texts stay null."""
    at = docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and masked(t) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)
