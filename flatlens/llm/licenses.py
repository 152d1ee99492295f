"""Short license notices in text, also with a few letters wrong.

A notice with at most ``k`` edits, cut into ``k`` + 1 pieces, has one piece that is
unchanged (the pigeonhole principle). An automaton finds all pieces of all notices in
one pass; only around these does the regex library match the notice with bounded
errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Labels of licenses and the notices that name them, as words. Words in capitals and
#: numbers tell licenses apart, so they have to stand in the text unchanged.
NOTICES = [
    ("mit", "under the MIT license"),
    ("mit", "permission is hereby granted free of charge"),
    ("apache-2", "APACHE license version 2"),
    ("apache-2", "APACHE license 2 0"),
    ("cc-by-nc", "CC BY NC"),
    ("cc-by-nc", "creative commons attribution NONCOMMERCIAL"),
    ("cc-by-sa", "CC BY SA"),
    ("cc-by-sa", "creative commons attribution SHAREALIKE"),
    ("cc-by", "CC BY 4 0"),
    ("cc-by", "creative commons attribution 4 0"),
    ("cc0", "CC0 1 0 universal"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3"),
    ("lgpl", "gnu LESSER general public license"),
    ("agpl", "gnu AFFERO general public license"),
    ("mpl-2", "MOZILLA public license version 2"),
    ("bsd", "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute"),
    ("unlicense", "this is free and unencumbered software"),
]
#: Edits that a notice may have: a letter put in, left out or replaced. Two make a swapped pair.
EDITS = 2
#: Shorter notices have to stand unchanged, as edits could make other words of them.
LEAST_CHARACTERS = 20
#: Lower-cases A-Z, keeps digits and everything outside ASCII, and turns the rest into spaces.
WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


class Notice(NamedTuple):
    label: str
    notice: str
    start: int
    end: int
    edits: int


class Pattern:
    """One notice, ready to be looked for in words joined by single spaces."""

    def __init__(self, label: str, notice: str):
        self.label, self.notice = label, notice.lower()
        self.fixed = {w.lower() for w in notice.split() if w.isupper() or w.isdigit()}
        self.edits = EDITS if len(notice) >= LEAST_CHARACTERS else 0
        near = f"(?<= )(?:{regex.escape(self.notice, literal_spaces=True)}){{e<={self.edits}}}(?= )"
        self.near = regex.compile(near, regex.BESTMATCH)

    @property
    def pieces(self) -> Iterator[tuple[int, str]]:
        cuts = [len(self.notice) * k // (self.edits + 1) for k in range(self.edits + 2)]
        return ((a, self.notice[a:b]) for a, b in zip(cuts, cuts[1:]))

    def match(self, text: str, start: int) -> tuple[int, int, int] | None:
        """Start, end and edits of the notice if it stands at ``start`` or a few edits away."""
        end = start + len(self.notice)
        if start > 0 and text[start - 1 : end + 1] == f" {self.notice} ":
            return start, end, 0
        if not self.edits:
            return None
        found = self.near.search(text, max(0, start - self.edits - 1), end + self.edits + 1)
        if found and self.fixed <= set(found[0].split()):
            return *found.span(), sum(found.fuzzy_counts)
        return None


class Finder:
    """Looks for all notices in one text after another. Sent to tasks as the plain list of notices."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.notices = notices

    def __getstate__(self) -> dict:
        return {"notices": self.notices}

    @cached_property
    def pieces(self) -> ahocorasick.Automaton:
        """All pieces, each with the notices that have it and where."""
        places: dict = {}
        for pattern in (Pattern(*notice) for notice in self.notices):
            for offset, piece in pattern.pieces:
                places.setdefault(piece, []).append((offset + len(piece) - 1, pattern))
        automaton = ahocorasick.Automaton()
        for piece, users in places.items():
            automaton.add_word(piece, users)
        automaton.make_automaton()
        return automaton

    def find(self, text: str | None) -> tuple[int, list[Notice]]:
        """The number of words and the notices in order, ``start`` and ``end`` in words."""
        words = (text or "").encode().translate(WORD_BYTES).split()
        plain = f" {b' '.join(words).decode()} "
        found: dict = {}
        for last, users in self.pieces.iter(plain):
            for offset, pattern in users:
                match = pattern.match(plain, last - offset)
                if match:
                    found[match[:2], pattern.label, pattern.notice] = match[2]
        exact = sorted(span for (span, *_), edits in found.items() if not edits)
        notices, passed, taken, word, at = [], 0, 0, 0, 0
        for (span, label, notice), edits in sorted(found.items(), key=lambda f: (f[0][0], f[1], f[0][1:])):
            while passed < len(exact) and exact[passed][1] <= span[0]:
                passed += 1
            if edits and (span[0] < taken or passed < len(exact) and exact[passed][0] < span[1]):
                continue
            taken = max(taken, span[1])
            word, at = word + plain.count(" ", at, span[0]), span[0]
            notices.append(Notice(label, notice, word - 1, word + plain.count(" ", *span), edits))
        return len(words), notices


def license_notices(
    docs: DataFrame, notices: list[tuple[str, str]] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``n_words`` and ``notices``, the license notices in its whole text.

    ``notices`` (pairs of a label and its words, by default :data:`NOTICES`) are
    found wherever their words stand one after another, whatever separates them, and
    with up to :data:`EDITS` letters wrong where no unchanged notice overlaps. The result has structs ``label``, ``notice``, ``start`` and
    ``end`` (word numbers from 0, end exclusive) and ``edits``, in order of their
    start. Words are runs of ASCII letters, digits and characters outside ASCII, with
    A-Z in lower case. NULL and empty texts have no words; repeated rows give
    repeated results; other columns are ignored. Nothing is shuffled.
    """
    finder = Finder(notices or NOTICES)
    fields = [("label", pa.string()), ("notice", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [finder.find(text.as_py()) for text in batch.column(1)]
            listed = pa.array([[n._asdict() for n in of] for _, of in found], pa.list_(pa.struct(fields)))
            counts = pa.array([n for n, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, listed], [id_col, "n_words", "notices"])

    kind = docs.schema[id_col].dataType.simpleString()
    notice = "struct<label: string, notice: string, start: bigint, end: bigint, edits: int>"
    return docs.select(id_col, text_col).mapInArrow(search, f"{id_col} {kind}, n_words bigint, notices array<{notice}>")
