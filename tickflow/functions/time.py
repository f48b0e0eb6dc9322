"""UTC time buckets computed from epoch microseconds.

Flooring ``unix_micros`` keeps the buckets in UTC whatever the session time
zone is, so hours and days never shift with a cluster's local settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(ts, micros: int) -> Column:
    """``ts`` floored to a multiple of ``micros`` since the epoch (UTC buckets)."""
    u = F.unix_micros(_col(ts))
    return F.timestamp_micros(u - F.pmod(u, F.lit(micros)))


def hour_start(ts) -> Column:
    """The UTC hour ``ts`` falls in."""
    return floor_time(ts, MICROS_PER_HOUR)


def utc_date(ts) -> Column:
    """The UTC calendar date of ``ts``."""
    u = F.unix_micros(_col(ts))
    days = ((u - F.pmod(u, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def parse_duration(spec) -> int:
    """Microseconds in a duration given as seconds (number) or text like '5 seconds', '1 hour'."""
    if isinstance(spec, (int, float)):
        return int(spec * MICROS_PER_SECOND)
    amount, unit = str(spec).split()
    unit = unit.lower().rstrip("s")
    scale = {
        "millisecond": 1_000,
        "second": MICROS_PER_SECOND,
        "minute": 60 * MICROS_PER_SECOND,
        "hour": MICROS_PER_HOUR,
        "day": MICROS_PER_DAY,
    }[unit]
    return int(float(amount) * scale)
