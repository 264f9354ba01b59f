"""Strict integer parsing and 32-bit id narrowing as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: ASCII digits with an optional sign. Java regexes treat
# [0-9] as ASCII only, so other Unicode digits do not match. Unlike $, \z does
# not let a trailing line end through.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# The same, with spaces allowed around it (used by tab-separated files).
PADDED_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def is_integer_text(field: Column, padded: bool = False) -> Column:
    """True when the field is written as a strict integer (overflow aside)."""
    return field.rlike(PADDED_INTEGER_PATTERN if padded else INTEGER_PATTERN)


def parse_bigint(field: Column, padded: bool = False) -> Column:
    """The field as BIGINT, or NULL unless it is a strict integer that fits."""
    text = F.trim(field, F.lit(" ")) if padded else field
    return F.when(is_integer_text(field, padded), text.try_cast("bigint"))


def to_int_id(col: Column, what: str) -> Column:
    """Narrow a BIGINT id to INT (as ALS needs), failing on ids beyond 32 bits.

    The check does not rely on ANSI mode, so an id is never truncated.
    """
    return F.when(col.isNull() | col.between(INT32_MIN, INT32_MAX), col.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} does not fit 32 bits: "), col.cast("string"))).cast(
            "int"
        )
    )
