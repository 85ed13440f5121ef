"""Text-to-number parsing that yields null, never an error, on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
WHOLE_NUMBER_TEXT = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(text: Column | str) -> Column:
    """Decimal text as a double, surrounding blanks ignored; else null.

    ``NaN``, ``Infinity``, ``1d`` and hexadecimal forms are no decimal text.
    """
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed).try_cast("double")


def parse_whole_number(text: Column | str) -> Column:
    """Whole-number text as a bigint, surrounding blanks ignored; else null."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(WHOLE_NUMBER_TEXT), trimmed).try_cast("bigint")


def parse_currency(text: Column | str) -> Column:
    """Money text such as ``$1,250,000`` as a double.

    Every ``$`` and ``,`` is removed and the rest is read as a decimal
    number; ``n/a`` or ``Contact for price`` give null.
    """
    return parse_double(F.regexp_replace(_col(text), r"[$,]", ""))
