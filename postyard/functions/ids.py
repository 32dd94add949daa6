"""Numeric ids that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS_19 = r"^[0-9]{1,19}\z"


def is_digit_id(col: Column) -> Column:
    """1 to 19 ASCII digits and within the signed 64-bit range."""
    return F.coalesce(col.rlike(DIGITS_19) & col.try_cast("bigint").isNotNull(), F.lit(False))


def digit_id(col: Column) -> Column:
    """The id as BIGINT, NULL unless it is 1 to 19 ASCII digits within range.
    Never goes through a double, so ids above 2^53 stay exact."""
    return F.when(col.rlike(DIGITS_19), col.try_cast("bigint"))


def above_cursor(col: Column, cursor: int | None) -> Column:
    """True for a digit id above ``cursor`` as numbers (any digit id when None).

    When the cursor has 19 digits, an id above it is a 19-digit string with no leading
    zero, so it also sorts above the cursor's digits as text. That text bound goes first:
    it reaches the Parquet scan, which then skips row groups whose ids all lie at or
    below the cursor, and the exact numeric test still decides each row."""
    numeric = digit_id(col)
    if cursor is None:
        return numeric.isNotNull()
    exact = numeric > F.lit(cursor).cast("bigint")
    if 10 ** 18 <= cursor <= 2 ** 63 - 1:
        return (col > F.lit(str(cursor))) & exact
    return exact
