"""Watermarks, lateness and window firings over an arrival order.

The window job keeps one watermark for the whole stream: ``M`` is the largest event time of
all *earlier* arrivals and the watermark is ``M - O - 1 ms``.  For an event in window
``[start, end)``:

* ``on_time``  when there is no ``M`` yet or ``M < end + O`` (counted, nothing emitted yet),
* ``late``     when ``end + O <= M < end + O + L`` (counted, its window re-fires at once),
* ``dropped``  when ``M >= end + O + L`` (ignored).

A window fires on time at the first arrival with ``t >= end + O`` if it holds an on-time
event; every late event re-fires its window with the cumulative count.  All of it is
computed as batch DataFrame operations over an arrival-order column, so the same code
backtests history and drives the micro-batches of the streaming jobs.

Input frames carry ``seq`` (arrival order, numeric, unique after de-duplication) and ``t``
(event time in ms); ``keys`` name independent streams (a topic, a producer run, a setting).
Settings are constants (``WindowSettings``) or per-row columns (``SettingColumns``); per-row
setting columns must be among the ``keys``, so that every grouping carries them along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watermill.functions.timefmt import from_millis, window_start_ms
from watermill.operators.scan import Scan, join_keyed, running
from watermill.operators.windows import floor_div
from watermill.settings import SettingColumns, WindowSettings

Settings = WindowSettings | SettingColumns

ON_TIME, LATE, DROPPED = "on_time", "late", "dropped"
# Stands for "no watermark yet" in level arithmetic; far below any real window index.
_NO_LEVEL = -(1 << 60)


def with_max_before(df: DataFrame, *, order: str = "seq", t: str = "t", out: str = "M",
                    keys: tuple[str, ...] | list[str] = (), dedupe: bool = True,
                    blocks: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``t`` of earlier rows in ``order`` (null for the first), per ``keys``.

    With ``dedupe`` rows repeating an ``order`` value are copies and are kept once.
    """
    return running(df, order, [Scan(out, t, "max", inclusive=False)], keys, blocks=blocks, dedupe_order=dedupe)


def classify(df: DataFrame, st: Settings, *, t: str = "t", m: str = "M") -> DataFrame:
    """Add window bounds (``w_start``, ``w_end`` in ms) and ``status`` from ``M`` and the window end."""
    size, delay, lateness = st.columns()
    tc = F.col(t)
    out = df.withColumn("w_start", tc - F.pmod(tc, size)).withColumn("w_end", F.col("w_start") + size)
    close = F.col("w_end") + delay
    expire = close + lateness
    status = (F.when(F.col(m).isNull() | (F.col(m) < close), F.lit(ON_TIME))
              .when(F.col(m) < expire, F.lit(LATE))
              .otherwise(F.lit(DROPPED)))
    return out.withColumn("status", status)


def statuses(df: DataFrame, st: Settings, *, keys: tuple[str, ...] | list[str] = (),
             order: str = "seq", blocks: int | None = None) -> DataFrame:
    """Watermark then status for every counted arrival (``seq``, ``t`` and ``keys`` required)."""
    return classify(with_max_before(df, order=order, keys=keys, blocks=blocks), st)


def with_bounds(df: DataFrame) -> DataFrame:
    """Timestamp columns ``window_start``/``window_end`` from the ms bounds."""
    return df.withColumn("window_start", from_millis("w_start")).withColumn("window_end", from_millis("w_end"))


def window_tallies(status_df: DataFrame, keys: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Per window: on-time, late and dropped event counts (partially aggregated before the shuffle)."""
    s = F.col("status")
    return status_df.groupBy(*keys, "w_start", "w_end").agg(
        F.count(F.when(s == ON_TIME, 1)).alias("on_time"),
        F.count(F.when(s == LATE, 1)).alias("late"),
        F.count(F.when(s == DROPPED, 1)).alias("dropped"),
    )


def on_time_closings(status_df: DataFrame, st: Settings, keys: tuple[str, ...] | list[str] = (),
                     tallies: DataFrame | None = None, blocks: int | None = None) -> DataFrame:
    """On-time firings: per window with on-time events, the arrival that closed it.

    Returns ``keys, w_start, w_end, on_time, fired_seq, closing_t``.

    The closing arrival of window ``w`` is the first arrival with ``t >= end + O``.  Rather
    than searching arrivals per window (a range join), take the arrivals that raise the
    closed-window level ``floor((max(M, t) - O) / S)``: there is at most one per window
    index.  Each covers the window indexes from its level before to its level after, so a
    window's closing arrival is the latest raising arrival whose level before is at most
    the window's index -- a running max over the union of both small tables.
    """
    keys = list(keys)
    size, delay, _ = st.columns()
    tallies = tallies if tallies is not None else window_tallies(status_df, keys)
    m, t = F.col("M"), F.col("t")
    level_after = floor_div(F.greatest(m, t) - delay, size)
    level_before = F.coalesce(floor_div(m - delay, size), F.lit(_NO_LEVEL))
    raises = (status_df.select(*keys, "seq", "t", level_before.alias("lb"), level_after.alias("la"))
              .where(F.col("la") > F.col("lb"))
              .select(*keys, (F.col("lb") * 2).alias("_ord"), F.col("seq").alias("r_seq"),
                      F.col("la").alias("r_level"), F.col("t").alias("r_t"),
                      F.lit(None).cast("bigint").alias("w_start"), F.lit(None).cast("bigint").alias("w_end"),
                      F.lit(None).cast("bigint").alias("on_time")))
    wins = (tallies.where(F.col("on_time") > 0)
            .select(*keys, (floor_div(F.col("w_start"), size) * 2 + 1).alias("_ord"),
                    F.lit(None).cast("bigint").alias("r_seq"), F.lit(None).cast("bigint").alias("r_level"),
                    F.lit(None).cast("bigint").alias("r_t"), "w_start", "w_end", "on_time"))
    both = raises.unionByName(wins)
    scanned = running(both, "_ord", [Scan("c_seq", "r_seq"), Scan("c_level", "r_level"), Scan("c_t", "r_t")],
                      keys, blocks=blocks)
    fired = scanned.where(F.col("w_start").isNotNull() & (F.col("c_level") > floor_div(F.col("w_start"), size)))
    return fired.select(*keys, "w_start", "w_end", "on_time", F.col("c_seq").alias("fired_seq"),
                        F.col("c_t").alias("closing_t"))


def late_firings(status_df: DataFrame, tallies: DataFrame, keys: tuple[str, ...] | list[str] = (),
                 blocks: int | None = None) -> DataFrame:
    """One firing per late event: its window's on-time count plus its rank among the window's late events.

    Returns ``keys, w_start, w_end, event_count, fired_seq``.
    """
    keys = list(keys)
    late = status_df.where(F.col("status") == LATE).select(*keys, "w_start", "w_end", "seq", F.lit(1).alias("_one"))
    ranked = running(late, "seq", [Scan("_rank", "_one", "sum")], [*keys, "w_start"], blocks=blocks)
    on_time = tallies.select(*keys, "w_start", "on_time")
    return (join_keyed(ranked, on_time, [*keys, "w_start"])
            .select(*keys, "w_start", "w_end", (F.coalesce(F.col("on_time"), F.lit(0)) + F.col("_rank")).alias("event_count"),
                    F.col("seq").alias("fired_seq")))


def firings(status_df: DataFrame, st: Settings, keys: tuple[str, ...] | list[str] = (),
            blocks: int | None = None) -> DataFrame:
    """The full firing log: ``keys, w_start, w_end, event_count, firing, fired_seq``."""
    keys = list(keys)
    tallies = window_tallies(status_df, keys)
    on_time = on_time_closings(status_df, st, keys, tallies, blocks).select(
        *keys, "w_start", "w_end", F.col("on_time").alias("event_count"), F.lit(ON_TIME).alias("firing"), "fired_seq")
    late = late_firings(status_df, tallies, keys, blocks).withColumn("firing", F.lit(LATE)).select(
        *keys, "w_start", "w_end", "event_count", "firing", "fired_seq")
    return on_time.unionByName(late)


def last_time(status_df: DataFrame, keys: tuple[str, ...] | list[str] = ()) -> DataFrame | object:
    """Largest event time of each stream: a scalar subquery without keys, else a small keyed table."""
    if not keys:
        return status_df.select(F.max("t")).scalar()
    return status_df.groupBy(*keys).agg(F.max("t").alias("_t_end"))


def settled_counts(status_df: DataFrame, st: Settings, keys: tuple[str, ...] | list[str] = (),
                   flush: bool = False) -> DataFrame:
    """Settled count per window (on-time plus late events).

    Without ``flush`` only windows that fired are reported: a late event, or an on-time
    event and some arrival with ``t >= end + O``.  With ``flush`` the input is closed at its
    end and every window holding a counted event reports.
    Returns ``keys, w_start, w_end, on_time, late, event_count``.
    """
    keys = list(keys)
    tallies = window_tallies(status_df, keys).withColumn("event_count", F.col("on_time") + F.col("late"))
    tallies = tallies.where(F.col("event_count") > 0)
    if flush:
        return tallies.drop("dropped")
    close = F.col("w_end") + st.columns()[1]
    if keys:
        ends = last_time(status_df, keys)
        fired = join_keyed(tallies, ends, keys).where(
            (F.col("late") > 0) | ((F.col("on_time") > 0) & (F.col("_t_end") >= close))).drop("_t_end")
    else:
        t_end = last_time(status_df)
        fired = tallies.where((F.col("late") > 0) | ((F.col("on_time") > 0) & (t_end >= close)))
    return fired.drop("dropped")
