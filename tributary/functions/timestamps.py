"""Parsing of compact source timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_compact_ts(col: Column) -> Column:
    """Parse ``yyyyMMddHHmmss`` plus optional fraction digits into TIMESTAMP_NTZ.

    The text must be all ASCII digits and at least 14 long. The first six digits
    after the 14th are the fraction, right-padded with zeros; further digits are
    cut without rounding. Invalid dates (Feb 30, month 13), hour 24 and second 60
    give NULL. Built from integer parts, so the result does not depend on the
    session time zone.
    """
    digits = col.rlike(r"\A[0-9]{14,}\z")

    def part(start: int, length: int) -> Column:
        return F.substring(col, start, length).cast("int")

    seconds = part(13, 2)
    fraction = F.rpad(F.substring(col, 15, 6), 6, "0")
    sec_with_fraction = F.concat(F.substring(col, 13, 2), F.lit("."), fraction).cast("decimal(8,6)")
    ts = F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), sec_with_fraction
    )
    return F.when(digits & (seconds < 60), ts)


def parse_exact14_ts(col: Column) -> Column:
    """Parse exactly 14 digits ``yyyyMMddHHmmss``; anything else gives NULL."""
    return F.when(col.rlike(r"\A[0-9]{14}\z"), parse_compact_ts(col))
