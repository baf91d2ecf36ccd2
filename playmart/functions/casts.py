"""Lenient text-to-number conversions.

Each returns null for empty text or text that is not a number of the target
kind, instead of failing the job as a plain cast does under ANSI mode.
Surrounding blanks are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c: str | Column, type_name: str = "bigint") -> Column:
    """Whole-number text (optional sign, digits) as ``int`` or ``bigint``; overflow gives null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_INTEGER), t.try_cast(type_name))


def decimal_text(c: str | Column, type_name: str = "double") -> Column:
    """Decimal or scientific-notation text as ``float`` or ``double``."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DECIMAL), t.try_cast(type_name))


def whole_number_text(c: str | Column) -> Column:
    """Text naming a whole number, in digits or scientific notation, as a bigint.

    ``1.74874E+12`` is read at its written value 1748740000000; a value with a
    fraction is not whole and gives null.
    """
    t = F.trim(_col(c))
    as_double = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
    whole = F.when(
        (as_double == F.floor(as_double)) & (F.abs(as_double) < F.lit(9.2e18)),
        as_double.try_cast("bigint"),
    )
    return F.coalesce(F.when(t.rlike(_INTEGER), t.try_cast("bigint")), whole)
