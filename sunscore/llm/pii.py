"""Personal data in texts: patterns propose, checksums confirm, context decides.

Kinds: ``email``, ``ip``, ``card`` (Luhn), ``phone`` (international, with a
plus sign), ``iban`` (mod 97) and ``local_phone`` (a number without a plus
sign, which counts only next to a word that announces one).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone")

#: Words within this many characters before a span adjust its score.
CONTEXT_CHARS = 40
MIN_SCORE = 0.5
MOST_IBAN_CHARS = 34

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, so the run is taken whole; this
# keeps the search linear on very long digit strings.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
_IBAN_GROUP = re.compile(r" ?[A-Z0-9]+(?![A-Za-z0-9])")
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FK FO FI GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN_LENGTHS = {country: length for length, countries in _IBAN_COUNTRIES.items() for country in countries.split()}
_LOCAL_PHONE = re.compile(r"(?<![0-9A-Za-z+.(-])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,5}){1,4}(?![0-9A-Za-z])")
_PHONE_WORDS = re.compile(r"\b(?:phone|tel|telephone|call|mobile|fax|telefon|handy|téléphone|teléfono|móvil)\b", re.I)
_OTHER_NUMBER_WORDS = re.compile(r"\b(?:order|invoice|isbn|version|date|ref|id)\b", re.I)


class Span(NamedTuple):
    """A found value: code point positions, ``end`` exclusive."""

    start: int
    kind: str
    end: int


def luhn_valid(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def iban_valid(value: str) -> bool:
    compact = value.replace(" ", "")
    moved = compact[4:] + compact[:4]
    return 15 <= len(compact) <= MOST_IBAN_CHARS and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[Span]:
    last = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < m.start():
            last = m.end()
            yield Span(start, "email", last)


def _ibans(text: str) -> Iterator[Span]:
    """Account numbers end with a group of characters. The country tells their
    length; where it is not known, the longest valid number counts."""
    last = 0
    for m in _IBAN_START.finditer(text):
        if m.start() < last:
            continue
        ends, end, most = [], m.end(), m.start() + 2 * MOST_IBAN_CHARS
        while group := _IBAN_GROUP.match(text, end, most):
            end = group.end()
            ends.append(end)
        length = _IBAN_LENGTHS.get(m[0][:2])
        for end in reversed(ends):
            value = text[m.start() : end]
            if length in (None, len(value.replace(" ", ""))) and iban_valid(value):
                last = end
                yield Span(m.start(), "iban", end)
                break


def _digits(value: str) -> str:
    return "".join(c for c in value if "0" <= c <= "9")


def _local_phones(text: str) -> Iterator[Span]:
    """Plain numbers start at 0.3; a phone word just before adds 0.4 and a word
    for another kind of number takes 0.3 away."""
    for m in _LOCAL_PHONE.finditer(text):
        if 7 <= len(_digits(m[0])) <= 12:
            before = text[max(0, m.start() - CONTEXT_CHARS) : m.start()]
            score = 0.3 + 0.4 * bool(_PHONE_WORDS.search(before)) - 0.3 * bool(_OTHER_NUMBER_WORDS.search(before))
            if score >= MIN_SCORE:
                yield Span(m.start(), "local_phone", m.end())


def find_spans(text: str | None) -> list[Span]:
    """All spans of a text by start, then kind. Matches of one kind do not
    overlap; spans of different kinds may. Null has none."""
    if not text:
        return []
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split(".")):
            found.append(Span(m.start(), "ip", m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and luhn_valid(digits):
            found.append(Span(m.start(), "card", m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(Span(m.start(), "phone", m.end()))
    base = sorted(found)
    taken = {p for s in base for p in (s.start, s.end)}
    found += _ibans(text)
    found += [s for s in _local_phones(text) if s.start not in taken and s.end not in taken]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def redact(text: str | None) -> str | None:
    """Replace each span by its kind in angle brackets; of overlapping spans
    the one that starts first names the place and all are removed."""
    spans = find_spans(text)
    if not spans:
        return text
    parts, at = [], 0
    for s in spans:
        if s.start >= at:
            parts += [text[at : s.start], f"<{s.kind}>"]
        at = max(at, s.end)
    return "".join([*parts, text[at:]])


def detect_pii(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``spans``, an array of (start, kind, end), per row."""

    @F.pandas_udf("array<struct<start:int,kind:string,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [s._asdict() for s in find_spans(t)], na_action=None)

    return docs.select(F.col(key).alias("doc_id"), spans(F.col(text).cast("string")).alias("spans"))


def redact_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by its kind."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return docs.withColumn(text, redacted(F.col(text)))


def summarize_pii(found: DataFrame) -> DataFrame:
    """Counts per base kind and the spans as ``kind:start:end`` lists, from
    the result of ``detect_pii``."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
