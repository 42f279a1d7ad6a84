"""Time arithmetic and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000

# HTTP date form used in response documents, e.g. "Mon, 06 May 2024 09:00:05 GMT".
HTTP_DATE_FORMAT = "EEE, dd MMM yyyy HH:mm:ss 'GMT'"


def parse_duration_seconds(duration: str | int | float) -> int:
    """``"2 minutes"``, ``"1 hour"``, ``"7200 seconds"`` or a number of seconds."""
    if isinstance(duration, (int, float)):
        return int(duration)
    amount, unit = duration.split()
    unit = unit.lower().rstrip("s")
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(float(amount) * factor)


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * MICROS)))


def interval_end(ts: Column, seconds: int) -> Column:
    """End of the epoch-aligned interval ``[k*s, (k+1)*s)`` holding ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * MICROS)) + F.lit(seconds * MICROS))


def add_seconds(ts: Column, seconds: int | Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + (F.lit(seconds) if isinstance(seconds, int) else seconds) * F.lit(MICROS))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference in seconds as a double, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS))


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def http_date(ts: Column) -> Column:
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), HTTP_DATE_FORMAT)
