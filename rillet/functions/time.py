"""Time helpers that do not depend on the session time zone.

Timestamps are instants; flooring and formatting are done on epoch microseconds, so a
session in any time zone gets UTC hours and UTC text.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ts: str | Column, micros: int) -> Column:
    """Truncate a timestamp to a multiple of ``micros`` since the epoch (UTC aligned)."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def floor_hour(ts: str | Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour; null stays null."""
    return floor_to(ts, MICROS_PER_HOUR)


_UNITS = {
    1: ("us", "microsecond", "microseconds"),
    1_000: ("ms", "millisecond", "milliseconds"),
    1_000_000: ("s", "sec", "secs", "second", "seconds"),
    60_000_000: ("m", "min", "mins", "minute", "minutes"),
    MICROS_PER_HOUR: ("h", "hour", "hours"),
    24 * MICROS_PER_HOUR: ("d", "day", "days"),
    7 * 24 * MICROS_PER_HOUR: ("w", "week", "weeks"),
}
MICROS_PER_UNIT = {name: micros for micros, names in _UNITS.items() for name in names}


def duration_micros(text: str) -> int:
    """Microseconds of a duration such as ``'5 seconds'``, ``'1 hour'`` or ``'250 ms'``."""
    parts = text.strip().split()
    if len(parts) != 2:
        raise ValueError(f"duration must look like '<n> <unit>': {text!r}")
    if parts[1].lower() not in MICROS_PER_UNIT:
        raise ValueError(f"unknown duration unit in {text!r}")
    return int(round(float(parts[0]) * MICROS_PER_UNIT[parts[1].lower()]))


def utc_text(ts: str | Column, with_fraction: bool = False) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC (fraction dropped by default)."""
    t = _col(ts)
    # The cast gives the wall clock of the session zone; convert that wall clock to UTC.
    utc_ntz = F.convert_timezone(F.current_timezone(), F.lit("UTC"), t.cast("timestamp_ntz"))
    text = F.date_format(utc_ntz, "yyyy-MM-dd HH:mm:ss")
    if with_fraction:
        us = F.unix_micros(t)
        frac = F.lpad(F.pmod(us, F.lit(1_000_000)).cast("string"), 6, "0")
        text = F.concat(text, F.lit("."), frac)
    return text


def register_functions(spark: SparkSession) -> None:
    """Register ``MyFloor(ts TIMESTAMP) -> TIMESTAMP``, the UTC hour floor, as a SQL function.

    It is a SQL function, so calls are inlined into the plan and stay in generated code.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION MyFloor(ts TIMESTAMP) RETURNS TIMESTAMP "
        "RETURN timestamp_micros(unix_micros(ts) - pmod(unix_micros(ts), "
        f"{MICROS_PER_HOUR}))"
    )
