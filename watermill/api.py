"""The public operators, each a ``DataFrame -> DataFrame`` function that composes with ``df.transform``.

They work on any DataFrame of events with an ``event_time`` timestamp and, where arrival
order matters, an arrival-order column (``seq`` by default: numeric, rising with arrival;
rows sharing it are copies of one arrival and count once).  Rows without an event time are
left out.
Durations are in seconds.  Window bounds come back as ``window_start``/``window_end``
timestamps.  The jobs in ``watermill.plans`` are these operators applied to the landed tables.

    from functools import partial
    firings = events.transform(partial(api.window_firings, size=10, delay=5, lateness=5))
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watermill.functions.codec import decode_flagged, encode_value, fail_on_error
from watermill.functions.timefmt import floor_to_millis, from_millis, millis
from watermill.operators import lateness as lt
from watermill.operators import replay as rp
from watermill.operators import trailing as tr
from watermill.operators.windows import tumbling_counts as _tumbling_counts
from watermill.plans.arrival_jobs import summary_line
from watermill.settings import WindowSettings
from watermill.sources import topic as topics

# Sources and sinks


def read_events(spark: SparkSession, source: str, *, stream: bool = False) -> DataFrame:
    """Every record's value as text from a topic (``kafka://servers/topic``) or a JSON-lines folder,
    from the earliest record on every launch."""
    return topics.read_values(spark, source, stream=stream)


def write_events(df: DataFrame, target: str) -> None:
    """Publish events keyed by ``event_id`` with the producer's JSON value (acks from all replicas)."""
    topics.write_records(df.select(F.col("event_id").alias("msg_key"), encode_value().alias("value")), target)


def write_summaries(df: DataFrame, checkpoint: str | None = None):
    """Log every summary line (``line``) in full: a stream through the console sink, a batch from the executors."""
    from watermill.sources.console import log_lines, write_summaries as console

    if df.isStreaming:
        return console(df, checkpoint)
    log_lines(df)
    return None


# Projections


def decode_events(df: DataFrame, value: str = "value", on_error: str = "fail") -> DataFrame:
    """Typed events from JSON text.  ``on_error="fail"`` ends the job on the first invalid
    record; ``"flag"`` keeps every row and adds ``error`` (null when valid)."""
    keep = [c for c in df.columns if c != value]
    decoded = decode_flagged(df, value, keep)
    if on_error == "flag":
        return decoded
    if on_error != "fail":
        raise ValueError("on_error must be 'fail' or 'flag'")
    return fail_on_error(decoded)


def encode_events(df: DataFrame) -> DataFrame:
    """Messages from events: ``key`` is the event id, ``value`` the producer's JSON text."""
    return df.select(F.col("event_id").alias("key"), encode_value().alias("value"))


def with_event_time(df: DataFrame, col: str = "event_time") -> DataFrame:
    """The event time floored to the millisecond, as all window logic uses it."""
    return df.withColumn(col, floor_to_millis(col))


def format_summaries(df: DataFrame) -> DataFrame:
    """Add ``line``: ``Window[<start> - <end>]: count=<n>`` for rows with window bounds and ``event_count``."""
    return df.withColumn("line", summary_line())


# Windows, watermarks, lateness


def _settings(size: float, delay: float = 5, lateness: float = 5) -> WindowSettings:
    return WindowSettings.seconds(size, delay, lateness)


def _events(df: DataFrame, seq: str) -> DataFrame:
    out = df.where(F.col("event_time").isNotNull()).withColumn("t", millis("event_time"))
    return out if seq == "seq" else out.withColumn("seq", F.col(seq))


def tumbling_counts(df: DataFrame, size: float = 10, keys: tuple[str, ...] = ()) -> DataFrame:
    """Events per epoch-aligned tumbling window (per ``keys``), arrival order ignored."""
    events = df.where(F.col("event_time").isNotNull()).withColumn("t", millis("event_time"))
    return _tumbling_counts(events, _settings(size).size_ms, keys=keys)


def assign_windows(df: DataFrame, size: float = 10) -> DataFrame:
    """Add the window bounds of every event."""
    ms = _settings(size).size_ms
    t = millis("event_time")
    start = t - F.pmod(t, F.lit(ms))
    return df.withColumn("window_start", from_millis(start)).withColumn("window_end", from_millis(start + F.lit(ms)))


def with_watermark(df: DataFrame, delay: float = 5, seq: str = "seq", keys: tuple[str, ...] = ()) -> DataFrame:
    """Add ``max_before`` (largest event time of earlier arrivals) and ``watermark`` (minus the delay and 1 ms)."""
    scanned = lt.with_max_before(_events(df, seq), keys=keys)
    wm = F.col("M") - F.lit(int(round(delay * 1000)) + 1)
    return scanned.withColumn("max_before", from_millis("M")).withColumn("watermark", from_millis(wm)).drop("M", "t")


def classify_lateness(df: DataFrame, size: float = 10, delay: float = 5, lateness: float = 5, seq: str = "seq",
                      keys: tuple[str, ...] = ()) -> DataFrame:
    """Add window bounds and ``status``: on_time, late or dropped."""
    st = _settings(size, delay, lateness)
    return lt.with_bounds(lt.statuses(_events(df, seq), st, keys=keys)).drop("M", "t", "w_start", "w_end")


def _status(df: DataFrame, st: WindowSettings, seq: str, keys) -> DataFrame:
    return lt.statuses(_events(df, seq).select(*keys, "seq", "t"), st, keys=keys)


def on_time_firings(df: DataFrame, size: float = 10, delay: float = 5, lateness: float = 5, seq: str = "seq",
                    keys: tuple[str, ...] = ()) -> DataFrame:
    """One firing per closed window: on-time count and the arrival (``fired_seq``) that closed it."""
    st = _settings(size, delay, lateness)
    fired = lt.on_time_closings(_status(df, st, seq, keys), st, keys)
    return lt.with_bounds(fired).select(*keys, "window_start", "window_end",
                                        F.col("on_time").alias("event_count"), "fired_seq")


def window_firings(df: DataFrame, size: float = 10, delay: float = 5, lateness: float = 5, seq: str = "seq",
                   keys: tuple[str, ...] = ()) -> DataFrame:
    """The full firing log with allowed lateness."""
    st = _settings(size, delay, lateness)
    log = lt.firings(_status(df, st, seq, keys), st, keys)
    return lt.with_bounds(log).select(*keys, "window_start", "window_end", "event_count", "firing", "fired_seq")


def final_counts(df: DataFrame, size: float = 10, delay: float = 5, lateness: float = 5, seq: str = "seq",
                 keys: tuple[str, ...] = (), flush: bool = False) -> DataFrame:
    """Settled count of every window that fired (every window with counted events if ``flush``)."""
    st = _settings(size, delay, lateness)
    settled = lt.settled_counts(_status(df, st, seq, keys), st, keys, flush=flush)
    return lt.with_bounds(settled).select(*keys, "window_start", "window_end", "event_count")


# Trailing windows


def trailing_aggregate(df: DataFrame, span: float = 1800, values: tuple[str, ...] = (), keys: tuple[str, ...] = (),
                       closed: bool = False, seq: str = "seq") -> DataFrame:
    """For every event: ``trailing_count`` and, per value column, its count, sum, minimum, maximum and average
    (``trailing_values_*``, ``trailing_sum_*``, ``trailing_min_*``, ``trailing_max_*``, ``trailing_avg_*``) over
    the events (per key) of the last ``span`` seconds, ``(t - span, t]`` (``[t - span, t]`` if closed)."""
    events = _events(df, seq)
    out = tr.trailing_totals(events.select(*keys, "seq", "t", *values), int(round(span * 1000)), values,
                             closed=closed, keys=keys)
    return events.drop("t").join(out.drop(*keys), "seq")


# Event generation and replay


def generate_events(runs: DataFrame, seed: int = 42) -> DataFrame:
    """The load producer's events for every run (``run_id``, ``event_count``, ``interval_ms``, ``started_at``)."""
    return rp.generate_events(runs, seed)


def replay(events: DataFrame, mode: str = rp.NORMAL, seed: int = 42) -> DataFrame:
    """Add ``send_index`` in the producer's ``mode``: NORMAL, OUT_OF_ORDER or LATE_EVENTS."""
    mode = mode.upper()
    if mode == rp.NORMAL:
        return rp.replay_normal(events)
    if mode == rp.OUT_OF_ORDER:
        return rp.replay_out_of_order(events, seed)
    if mode == rp.LATE_EVENTS:
        return rp.replay_late(events, seed)
    raise ValueError(f"unknown mode {mode!r}")
