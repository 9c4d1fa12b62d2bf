"""Trailing 30-minute counts on a live stream: one result per event, emitted once.

One watermark serves the whole stream: ``M`` is the largest event time of earlier arrivals
and an arrival is accepted when there is no ``M`` yet or ``t >= M - O``; otherwise it is
dropped and counted nowhere.  An accepted event is answered once the watermark
``M - O - 1 ms`` reaches its time, because no event that could still arrive falls into its
frame after that.  The carried state holds only events a pending frame can still reach:
pending events, and answered ones newer than ``watermark - span``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watermill.functions.timefmt import millis
from watermill.operators import lateness as lt
from watermill.operators.scan import blocks_for
from watermill.operators.trailing import THIRTY_MINUTES_MS, trailing_totals
from watermill.settings import DEFAULT_WATERMARK_SECONDS, new_run_dir
from watermill.sources.tables import arrivals
from watermill.streaming.batches import BatchStore
from watermill.streaming.recorded import follow
from watermill.streaming.window_stream import arrival_source

META, BUFFER = "state_meta", "state_events"


def trailing_step(batch: DataFrame, batch_id: int, store: BatchStore, span_ms: int, delay_ms: int,
                  keys: tuple[str, ...] = (), values: tuple[str, ...] = ()) -> None:
    """Advance the trailing-aggregate stream by one micro-batch (``seq``, ``t``, ``keys`` and ``values``).

    Writes ``trailing_count`` and, per value column, ``trailing_sum_*``/``trailing_avg_*``
    for every event that became due in this micro-batch.
    """
    spark = batch.sparkSession
    meta = store.position_before(spark, META, batch_id) or {}
    m0, last0 = meta.get("m"), meta.get("last_seq")
    buffer = store.latest_before(spark, BUFFER, batch_id)

    rows = batch.where(F.col("t").isNotNull())
    if last0 is not None:
        rows = rows.where(F.col("seq") > F.lit(last0))
    sized = rows.persist()
    agg = sized.agg(F.max("t").alias("m"), F.max("seq").alias("s"), F.count(F.lit(1)).alias("n")).first()
    blocks = blocks_for(sized, agg["n"])
    rows = lt.with_max_before(sized, blocks=blocks)
    if m0 is not None:
        rows = rows.withColumn("M", F.greatest(F.col("M"), F.lit(m0)))
    rows = rows.persist()
    try:
        m1 = max([v for v in (m0, agg["m"]) if v is not None], default=None)
        last1 = max([v for v in (last0, agg["s"]) if v is not None], default=None)
        accepted = rows.where(F.col("M").isNull() | (F.col("t") >= F.col("M") - F.lit(delay_ms)))
        vals = [F.col(v).cast("double").alias(v) for v in values]
        events = accepted.dropna(subset=list(keys)) if keys else accepted
        events = events.select("seq", "t", *keys, *vals, F.lit(False).alias("emitted"))
        events = (events if buffer is None else buffer.unionByName(events)).persist()
        wm = None if m1 is None else m1 - delay_ms - 1
        due = (F.lit(False) if wm is None else (F.col("t") <= F.lit(wm)))
        counted = trailing_totals(events.select("seq", "t", *keys, *values), span_ms, values, keys=keys,
                                  blocks=blocks_for(events, events.count()))
        fresh = events.where(~F.col("emitted") & due).select("seq")
        out = fresh.join(counted.drop(*keys), "seq").join(events.select("seq", *keys), "seq")
        store.write(out, "counts", batch_id)
        keep = F.lit(True) if wm is None else (F.col("t") > F.lit(wm - span_ms))
        nxt = events.where(keep).select("seq", "t", *keys, *values, (F.col("emitted") | due).alias("emitted"))
        store.write(nxt, BUFFER, batch_id)
        store.write_position(spark, META, batch_id, {"m": m1, "last_seq": last1})
        events.unpersist()
    finally:
        rows.unpersist()
        sized.unpersist()


def trailing_aggregate_stream(events: DataFrame, work: str, span_ms: int, delay_ms: int, keys: tuple[str, ...] = (),
                              values: tuple[str, ...] = ()) -> BatchStore:
    """Run trailing aggregates over events (``seq``, ``event_time``, ``keys`` and ``values``), a stream or recorded
    history to follow, until it has caught up; results land in the store's ``counts`` output.

    With ``keys`` a frame holds only events that are equal in them, and events with a null key have no result.
    """
    store = BatchStore(f"{work}/out")

    def each_batch(df: DataFrame, batch_id: int) -> None:
        rows = df.select("seq", *keys, *values, millis("event_time").alias("t"))
        trailing_step(rows, batch_id, store, span_ms, delay_ms, tuple(keys), tuple(values))

    follow(events, "seq", work, each_batch, events if events.isStreaming else None)
    return store


def _run(spark: SparkSession, folder: str, span_minutes: float, delay_seconds: float, by_user: bool,
         work: str | None, source: str | None = None) -> DataFrame:
    work = work or new_run_dir(spark, "trailing-stream")
    span_ms, delay_ms = int(span_minutes * 60_000), int(delay_seconds * 1000)
    events = arrivals(spark, folder) if source is None else arrival_source(spark, folder, work, source=source)
    store = trailing_aggregate_stream(events, work, span_ms, delay_ms, ("user_id",) if by_user else ())
    schema = "seq bigint, user_id string, trailing_count bigint" if by_user else "seq bigint, trailing_count bigint"
    return store.read_all(spark, "counts", schema)


def trailing_count_stream(spark: SparkSession, folder: str, span_minutes: float = THIRTY_MINUTES_MS / 60_000,
                          delay_seconds: float = DEFAULT_WATERMARK_SECONDS, work: str | None = None,
                          source: str | None = None) -> DataFrame:
    """Trailing 30-minute count per accepted event of the live arrivals stream."""
    return _run(spark, folder, span_minutes, delay_seconds, False, work, source).select("seq", "trailing_count")


def trailing_count_by_user_stream(spark: SparkSession, folder: str, span_minutes: float = THIRTY_MINUTES_MS / 60_000,
                                  delay_seconds: float = DEFAULT_WATERMARK_SECONDS,
                                  work: str | None = None, source: str | None = None) -> DataFrame:
    """Per-user trailing 30-minute count per accepted event, one watermark for all users."""
    return _run(spark, folder, span_minutes, delay_seconds, True, work, source).select(
        "seq", "user_id", "trailing_count")
