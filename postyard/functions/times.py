"""Timestamps that arrive as ISO-8601 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T', time with optional fraction, and a zone: Z or a numeric offset.
ISO_8601_WITH_ZONE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
                      r"(?:\.[0-9]{1,9})?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)\z")


def parse_iso_utc(col: Column) -> Column:
    """ISO-8601 text with a zone as a UTC instant; NULL when empty, zone-less or not a
    real calendar time (2022-02-30 gives NULL)."""
    return F.when(col.rlike(ISO_8601_WITH_ZONE), col.try_cast("timestamp"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in fractional seconds (microsecond precision)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
