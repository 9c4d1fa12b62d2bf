"""Two ways the window job behaves when run live rather than replayed event by event.

* **Timer watermark.**  A live job publishes its watermark on a wall-clock timer (every 200 ms
  by default), not after every event.  Records arrive at their append time; a record is judged
  against the watermark of the last tick before it, i.e. the largest event time of records
  appended before that tick.  A window fires on time at the first tick whose watermark passes
  its end plus the delay; late records still fire at once.
* **Per-partition watermarks.**  A topic with many partitions is read in parallel; every
  partition keeps the largest event time it has seen and the job's watermark is the minimum over
  partitions (a partition that has sent nothing yet holds it back).  For a threshold ``x`` the
  watermark has passed ``x`` after position ``C(x)``, the latest first position at which any
  partition reaches ``x``.  Because each partition's positions rise with its running maximum,
  ``C(x)`` is the largest position among the records that raise their partition's maximum from
  below ``x`` -- a running max over those few records in threshold order, with no pairing of
  windows and partitions.

Invalid records are left out of both (they would stop the strict job); records repeating whole
count once.  Arrival order is ``append_time``, then ``partition``, then ``offset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watermill.functions.timefmt import from_millis
from watermill.operators import lateness as lt
from watermill.operators.scan import Scan, running
from watermill.operators.windows import floor_div
from watermill.plans.arrival_jobs import summary_line
from watermill.plans.topic_jobs import ARRIVAL_ORDER, decoded_records, with_arrival_index
from watermill.settings import WindowSettings, materialize
from watermill.sources.tables import messages, topic_records, unique_messages

FIRING_COLUMNS = ("window_start", "window_end", "event_count", "firing", "fired_at", "cause_partition",
                  "cause_offset", "line")


def valid_topic_records(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Valid records of one topic with ``seq`` (arrival position), ``t`` and ``append_ms``."""
    df = unique_messages(topic_records(messages(spark, folder, ["topic", *ARRIVAL_ORDER, "value"]), topic))
    valid = decoded_records(df, list(ARRIVAL_ORDER)).where(F.col("error").isNull())
    valid = valid.select(*ARRIVAL_ORDER, F.unix_millis("event_time").alias("t"),
                         F.unix_millis("append_time").alias("append_ms"))
    return materialize(with_arrival_index(valid, out="seq", dedupe=False))


def _late_log(status: DataFrame, tallies: DataFrame) -> DataFrame:
    late = lt.late_firings(status, tallies)
    causes = status.select(F.col("seq").alias("fired_seq"), F.col("partition").alias("cause_partition"),
                           F.col("offset").alias("cause_offset"), from_millis("append_ms").alias("fired_at"))
    return late.join(causes, "fired_seq").withColumn("firing", F.lit(lt.LATE))


def _finish(log: DataFrame) -> DataFrame:
    return lt.with_bounds(log).select("window_start", "window_end", "event_count", "firing", "fired_at",
                                      "cause_partition", "cause_offset", summary_line().alias("line"))


def live_timer_watermark_firings(spark: SparkSession, folder: str, topic: str = "events", size_seconds: int = 10,
                                 delay_seconds: int = 5, lateness_seconds: int = 5,
                                 tick_ms: int = 200) -> DataFrame:
    """The firing log of the live job whose watermark is published every ``tick_ms`` of wall-clock time.

    ``fired_at`` is the tick for on-time firings and the record's append time for late ones;
    the cause of an on-time firing is the first record of the closing tick interval that
    reached the window's end plus the delay.
    """
    st = WindowSettings.seconds(size_seconds, delay_seconds, lateness_seconds)
    rec = valid_topic_records(spark, folder, topic).withColumn("tick", floor_div(F.col("append_ms"), tick_ms))
    # Largest event time per tick interval, then the largest over all earlier intervals.
    ticks = rec.groupBy("tick").agg(F.max("t").alias("t"))
    ticks = running(ticks, "tick", [Scan("M", "t", "max", inclusive=False)])
    status = materialize(lt.classify(rec.join(ticks.select("tick", "M"), "tick"), st))
    tallies = lt.window_tallies(status)
    # The tick intervals play the arrivals of the on-time rule: the interval whose maximum
    # passes end + O closes the window at the next tick.
    closings = lt.on_time_closings(ticks.withColumnRenamed("tick", "seq"), st, tallies=tallies)
    threshold = F.col("c.w_end") + F.lit(st.delay_ms)
    causes = (closings.alias("c").join(rec.alias("r"), F.col("r.tick") == F.col("c.fired_seq"))
              .where(F.col("r.t") >= threshold)
              .groupBy("c.w_start").agg(F.min(F.struct("r.seq", "r.partition", "r.offset")).alias("_cause")))
    on_time = (closings.join(causes, "w_start", "left")
               .select("w_start", "w_end", F.col("on_time").alias("event_count"), F.lit(lt.ON_TIME).alias("firing"),
                       from_millis((F.col("fired_seq") + 1) * F.lit(tick_ms)).alias("fired_at"),
                       F.col("_cause.partition").alias("cause_partition"), F.col("_cause.offset").alias("cause_offset")))
    late = _late_log(status, tallies).select(*on_time.columns)
    return _finish(on_time.unionByName(late))


def partition_closing_positions(rec: DataFrame, thresholds: DataFrame) -> DataFrame:
    """For every threshold row (``w_start``, ``kind``, ``x``) the position after which every
    partition has seen an event time of at least ``x``; null when some partition never does.

    ``rec`` holds ``partition``, ``seq`` (global arrival position) and ``t``.
    """
    raised = running(rec, "seq", [Scan("_before", "t", "max", inclusive=False)], ["partition"])
    raises = raised.where(F.col("_before").isNull() | (F.col("t") > F.col("_before"))).select(
        (F.coalesce(F.col("_before"), F.lit(-(1 << 60))) * 2 + 1).alias("_ord"), F.col("seq").alias("_pos"),
        F.lit(None).cast("bigint").alias("w_start"), F.lit(None).cast("string").alias("kind"),
        F.lit(None).cast("bigint").alias("x"))
    probes = thresholds.select((F.col("x") * 2).alias("_ord"), F.lit(None).cast("bigint").alias("_pos"),
                               "w_start", "kind", "x")
    # A probe sorts before a raise with the same value: only maxima strictly below x count.
    scanned = running(probes.unionByName(raises), "_ord", [Scan("_c", "_pos")])
    # Every partition must reach x at all: x no larger than the smallest partition maximum.
    floor_max = rec.groupBy("partition").agg(F.max("t").alias("_m")).select(F.min("_m")).scalar()
    return scanned.where(F.col("kind").isNotNull()).select(
        "w_start", "kind", "x", F.when(F.col("x") <= floor_max, F.col("_c")).alias("position"))


def partitioned_watermark_firings(spark: SparkSession, folder: str, topic: str = "events", size_seconds: int = 10,
                                  delay_seconds: int = 5, lateness_seconds: int = 5) -> DataFrame:
    """The firing log when every topic partition keeps its own watermark and the job takes their minimum.

    ``fired_at`` is the append time of the record after which the window fired.
    """
    st = WindowSettings.seconds(size_seconds, delay_seconds, lateness_seconds)
    rec = valid_topic_records(spark, folder, topic)
    size = st.size_ms
    wins = rec.select((F.col("t") - F.pmod(F.col("t"), F.lit(size))).alias("w_start")).distinct()
    thresholds = wins.select("w_start", F.lit("c").alias("kind"),
                             (F.col("w_start") + F.lit(size + st.delay_ms)).alias("x")).unionByName(
        wins.select("w_start", F.lit("e").alias("kind"),
                    (F.col("w_start") + F.lit(size + st.delay_ms + st.lateness_ms)).alias("x")))
    pos = partition_closing_positions(rec, thresholds)
    per_window = (pos.groupBy("w_start").agg(F.max(F.when(F.col("kind") == "c", F.col("position"))).alias("close_at"),
                                          F.max(F.when(F.col("kind") == "e", F.col("position"))).alias("expire_at")))
    judged = rec.withColumn("w_start", F.col("t") - F.pmod(F.col("t"), F.lit(size))).withColumn(
        "w_end", F.col("w_start") + F.lit(size)).join(per_window, "w_start")
    status_col = (F.when(F.col("close_at").isNull() | (F.col("seq") <= F.col("close_at")), F.lit(lt.ON_TIME))
                  .when(F.col("expire_at").isNull() | (F.col("seq") <= F.col("expire_at")), F.lit(lt.LATE))
                  .otherwise(F.lit(lt.DROPPED)))
    status = materialize(judged.withColumn("status", status_col))
    tallies = lt.window_tallies(status)
    closes = (tallies.where(F.col("on_time") > 0).join(per_window.where(F.col("close_at").isNotNull()), "w_start")
              .select("w_start", "w_end", "on_time", F.col("close_at").alias("fired_seq")))
    causes = rec.select(F.col("seq").alias("fired_seq"), F.col("partition").alias("cause_partition"),
                        F.col("offset").alias("cause_offset"), from_millis("append_ms").alias("fired_at"))
    on_time = closes.join(causes, "fired_seq").select(
        "w_start", "w_end", F.col("on_time").alias("event_count"), F.lit(lt.ON_TIME).alias("firing"),
        "fired_at", "cause_partition", "cause_offset")
    late = _late_log(status, tallies).select(*on_time.columns)
    return _finish(on_time.unionByName(late))
