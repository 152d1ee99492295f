"""Personal data in text: patterns propose spans, checksums and context settle them."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
#: Words near a span that make its kind likelier.
CONTEXT = {
    "email": r"e-?mail|contact|write|mailto",
    "ip": r"ip|host|server|address",
    "card": r"card|visa|mastercard|amex|credit|debit|payment",
    "phone": r"phone|tel|call|mobile|fax|whatsapp",
    "iban": r"iban|account|bank|transfer",
    "ssn": r"ssn|social|security",
}
CONTEXT_WORDS = {kind: re.compile(rf"\b(?:{words})\b", re.IGNORECASE) for kind, words in CONTEXT.items()}
REACH = 40
#: Score of a span before its context is seen, and what a context word adds.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "ssn": 0.4}
NEARBY = 0.3


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn check of card numbers."""
    doubled = "0246813579"
    return (sum(map(int, digits[-1::-2])) + sum(int(doubled[int(d)]) for d in digits[-2::-2])) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number's check digits are right (ISO 13616)."""
    plain = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for chain in DOTTED.finditer(text):
        parts, at = chain[0].split("."), chain.start()
        for k in range(0, len(parts) - 3, 4):
            end = at + sum(map(len, parts[k : k + 4])) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts[k : k + 4]):
                yield at, end
            at = end + 1


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    yield from (("ip", *span) for span in _addresses(text))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield "phone", *m.span()
    yield from (("iban", *span) for span in _ibans(text))
    yield from (("ssn", *m.span()) for m in SSN.finditer(text))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers; the search goes on where one ends, or behind the start of a match that holds none."""
    at = 0
    while match := IBAN.search(text, at):
        end = _iban_end(match)
        if end:
            yield match.start(), end
        at = end or match.start() + 1


def _iban_end(match: re.Match) -> int | None:
    """End of the longest part, cut at a space, whose check digits are right."""
    found = match[0]
    while len(found.replace(" ", "")) >= 15:
        if mod97(found):
            return match.start() + len(found)
        found = found.rpartition(" ")[0]
    return None


def find_spans(text: str | None, least_score: float = 0.5) -> list[Span]:
    """Spans of personal data in code points, by kind in the order of :data:`KINDS`, then by start.

    Emails, addresses, cards and phones are the leftmost matches of their kind
    that do not overlap and pass their check; their score starts high enough to
    keep them. An account number needs its check digits; a social security
    number has none and needs a context word within :data:`REACH` characters.
    The time taken is in proportion to the text, whatever it holds. NULL is empty.
    """
    spans, text = [], text or ""
    for kind, start, end in _proposed(text):
        around = f"{text[max(0, start - REACH) : start]} {text[end : end + REACH]}"
        score = min(1.0, SCORES[kind] + NEARBY * bool(CONTEXT_WORDS[kind].search(around)))
        if score >= least_score:
            spans.append(Span(kind, start, end, round(score, 2)))
    return spans


def personal_data(text: Column) -> Column:
    """Column form of :func:`find_spans`: an array of structs."""

    @F.pandas_udf("array<struct<kind: string, start: bigint, end: bigint, score: double>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[s._asdict() for s in find_spans(t)] for t in texts], dtype="object")

    return found(text)
