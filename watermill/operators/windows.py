"""Tumbling event-time windows: assignment and plain counts (arrival order plays no part)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watermill.functions.timefmt import from_millis, millis, window_start_ms


def floor_div(c: Column, n: int | Column) -> Column:
    """Exact floor division of a whole-number column by a positive whole number (also below zero)."""
    d = n if isinstance(n, Column) else F.lit(n)
    return ((c - F.pmod(c, d)) / d).cast("bigint")


def with_millis(df: DataFrame, ts: str = "event_time", out: str = "t") -> DataFrame:
    """Add the event time as whole milliseconds since the epoch (floored); rows without a time are dropped."""
    return df.where(F.col(ts).isNotNull()).withColumn(out, millis(ts))


def assign_windows(df: DataFrame, size_ms: int, t: str = "t") -> DataFrame:
    """Add ``w_start``/``w_end`` (ms) and ``window_start``/``window_end`` (timestamps) of the epoch-aligned window."""
    start = window_start_ms(F.col(t), size_ms)
    return (df.withColumn("w_start", start)
              .withColumn("w_end", F.col("w_start") + F.lit(size_ms))
              .withColumn("window_start", from_millis("w_start"))
              .withColumn("window_end", from_millis("w_end")))


def tumbling_counts(df: DataFrame, size_ms: int, t: str = "t", keys: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Count events per window (no grouping key besides ``keys``); empty windows have no row.

    The count is partially aggregated before the shuffle, so the exchange carries one
    row per window and map task, not one per event.
    """
    keys = list(keys)
    start = window_start_ms(F.col(t), size_ms)
    counts = df.groupBy(*keys, start.alias("w_start")).agg(F.count(F.lit(1)).alias("event_count"))
    return counts.select(
        *keys,
        from_millis("w_start").alias("window_start"),
        from_millis(F.col("w_start") + F.lit(size_ms)).alias("window_end"),
        "event_count",
    )
