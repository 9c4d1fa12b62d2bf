"""Event-time arithmetic and ISO-8601 text, as column expressions.

Window logic runs on whole milliseconds since the epoch (UTC).  Spark keeps microseconds,
so times are floored on entry; ``unix_millis`` rounds toward minus infinity, also before 1970.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def millis(ts: Column | str) -> Column:
    """Milliseconds since the epoch, floored (toward minus infinity)."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def from_millis(ms: Column | str) -> Column:
    """Timestamp for a count of milliseconds since the epoch."""
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)


def floor_to_millis(ts: Column | str) -> Column:
    """The timestamp floored to the millisecond."""
    return from_millis(millis(ts))


def window_start_ms(ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ms``: ``floor(ms / size) * size``."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return c - F.pmod(c, F.lit(size_ms))


def iso_instant(ts: Column | str, *, micros: bool = True) -> Column:
    """UTC ISO-8601 text ending in ``Z``: no fraction when it is zero, else 3 digits,
    or 6 when the microseconds are not zero (``micros=False`` always stops at 3)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(c)
    frac_us = F.pmod(us, F.lit(1_000_000))
    base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    ms_part = F.lpad((frac_us / 1000).cast("bigint").cast("string"), 3, "0")
    us_part = F.lpad(frac_us.cast("string"), 6, "0")
    if micros:
        frac = (F.when(frac_us == 0, F.lit(""))
                .when(F.pmod(frac_us, F.lit(1000)) == 0, F.concat(F.lit("."), ms_part))
                .otherwise(F.concat(F.lit("."), us_part)))
    else:
        frac = F.when((frac_us / 1000).cast("bigint") == 0, F.lit("")).otherwise(F.concat(F.lit("."), ms_part))
    return F.concat(base, frac, F.lit("Z"))
