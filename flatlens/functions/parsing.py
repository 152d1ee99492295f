"""Reading numbers out of feed text.

Feeds carry every value as text. A value counts as a number only when, after
surrounding white space is removed, it is an optional sign, digits and an
optional decimal fraction ("150000", "3.0", "-5000"). Everything else --
thousands separators ("1,200"), ranges ("10+"), words ("studio"), fractions
("5/12") and the missing-value tokens -- reads as NULL. The check runs before
the cast, so results are the same whether ANSI mode is on or off, and a text
such as "1e2" or "NaN" never sneaks through as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Texts the feeds use for "no value" (besides empty text).
MISSING_TOKENS = ("N/A", "NaN", "nan")

# White space removed around values: space, tab, newline, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\u000b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and newlines included).

    A character-set trim, several times cheaper per value than a regular
    expression.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_number(c: Column | str) -> Column:
    """Feed text as a DOUBLE, or NULL when it is not a plain decimal number."""
    text = strip_space(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_count(c: Column | str) -> Column:
    """Feed text as a BIGINT count: a plain number truncated toward zero.

    "3.0" gives 3 and "-1" gives -1; values outside the BIGINT range give NULL.
    """
    return parse_number(c).try_cast("bigint")


def is_missing_text(c: Column | str) -> Column:
    """True for NULL, empty (after trimming) or a missing-value token."""
    text = strip_space(c)
    return _col(c).isNull() | (text == "") | text.isin(*MISSING_TOKENS)
