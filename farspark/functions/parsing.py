"""Line and payload syntax as regular expressions and casts, evaluated in the JVM.

Patterns are anchored with ``\\A`` and ``\\z``: in Java regular expressions ``$`` also
matches before a final carriage return, which must make a line malformed.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, ASCII digits with an optional point and at least one
# digit, optional exponent.  Hexadecimal, NaN, Infinity and type suffixes do not match.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An item: optional sign and one or more Unicode decimal digits, nothing else.
ITEM_PATTERN = r"\A[+-]?\p{Nd}+\z"

# Characters at or below U+0020 are trimmed from both ends of a point field.
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def _unicode_digits() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII equivalent, from the Unicode database."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if "0" <= ch <= "9":
            continue
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


UNICODE_DIGITS, ASCII_DIGITS = _unicode_digits()


def trim_control(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_CONTROL, "")


def decimal_to_double(c: Column) -> Column:
    """The nearest double to a decimal field, or null unless it is a finite decimal number."""
    v = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def parse_item(payload: Column) -> Column:
    """The 64-bit item of a payload, or null when it is not an item.

    Non-ASCII decimal digits are mapped to their values before the cast; the cast
    yields null for values outside the signed 64-bit range.
    """
    ascii_form = F.translate(payload, UNICODE_DIGITS, ASCII_DIGITS)
    return F.when(payload.rlike(ITEM_PATTERN), ascii_form.try_cast("bigint"))
