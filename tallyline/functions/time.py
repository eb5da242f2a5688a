"""Epoch-aligned time buckets in exact integer arithmetic.

The helpers work on epoch microseconds, so they do not depend on the session
time zone and never round: an interval is ``[start, start + n)`` with ``start``
a multiple of ``n`` since 1970-01-01 00:00:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a TIMESTAMP or TIMESTAMP_NTZ column."""
    return F.unix_micros(_col(ts).cast("timestamp"))


def bucket_start_micros(ts: Column | str, length_micros: int) -> Column:
    """Start, in epoch microseconds, of the aligned bucket holding ``ts``."""
    us = epoch_micros(ts)
    return us - F.pmod(us, F.lit(length_micros))


def interval_end_ms(ts: Column | str, seconds: float) -> Column:
    """End of the epoch-aligned ``seconds``-long interval holding ``ts``, in epoch ms."""
    length = int(round(seconds * MICROS_PER_SECOND))
    if length <= 0 or length % 1000:
        raise ValueError("interval must be a positive whole number of milliseconds")
    end_us = bucket_start_micros(ts, length) + F.lit(length)
    return F.unix_millis(F.timestamp_micros(end_us))


def day_end_ms(ts: Column | str) -> Column:
    """End of the UTC calendar day holding ``ts``, in epoch milliseconds."""
    return interval_end_ms(ts, 86_400)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``, whatever the session time zone."""
    days = (bucket_start_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_date_of_ms(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    col = _col(ms)
    return F.date_from_unix_date(((col - F.pmod(col, F.lit(86_400_000))) / F.lit(86_400_000)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the epoch-aligned UTC hour holding ``ts``, as a TIMESTAMP."""
    return F.timestamp_micros(bucket_start_micros(ts, MICROS_PER_HOUR))


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in microseconds."""
    return epoch_micros(later) - epoch_micros(earlier)
