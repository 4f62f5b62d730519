"""Time arithmetic on TIMESTAMP_NTZ values that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """end minus start in seconds, microseconds as the fraction; null if either is null."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """end minus start in whole microseconds (BIGINT); null if either is null.

    Subtracting two TIMESTAMP_NTZ values gives a day-time interval whose parts
    are read directly, so no time-zone conversion (and no DST gap) is involved.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    iv = e - s
    return (
        F.extract(F.lit("DAY"), iv).cast("bigint") * 86_400_000_000
        + F.extract(F.lit("HOUR"), iv).cast("bigint") * 3_600_000_000
        + F.extract(F.lit("MINUTE"), iv).cast("bigint") * 60_000_000
        + (F.extract(F.lit("SECOND"), iv) * 1_000_000).cast("bigint")
    )


def hour_start(ntz: str | Column) -> Column:
    """The TIMESTAMP_NTZ value cut down to its hour."""
    value = F.col(ntz) if isinstance(ntz, str) else ntz
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    past = F.pmod(micros_between(epoch, value), F.lit(3_600_000_000))
    return value - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (past / F.lit(1_000_000)).cast("decimal(18,6)"))


def as_instant(ntz: str | Column) -> Column:
    """The TIMESTAMP_NTZ value read as UTC, as a TIMESTAMP (what streaming watermarks need).

    Built from the microsecond distance to the epoch, so the session time zone plays no part.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(micros_between(epoch, ntz))
