"""Live figures of the topics: what arrived each minute, how much of it was invalid or late, and how it lagged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watermill.functions.codec import decode_flagged
from watermill.functions.timefmt import millis
from watermill.operators import lateness as lt
from watermill.operators.scan import Scan, blocks_for, join_keyed, running
from watermill.settings import WindowSettings, new_run_dir
from watermill.streaming.batches import BatchStore
from watermill.streaming.topic_stream import ARRIVAL_ORDER, RECORD_KEY, follow_topic, new_records, save_reader_position

MINUTES, NEWEST = "minutes", "state_newest"
COUNTS = ("records", "invalid", "on_time", "late", "dropped")
SCHEMA = f"topic string, minute_start timestamp, {', '.join(f'{name} bigint' for name in COUNTS)}, max_lag_ms bigint"


def topic_health_job(spark: SparkSession, folder: str, size_seconds: int = 10, delay_seconds: int = 5, lateness_seconds: int = 5,
                     work: str | None = None, source: str | None = None, steps: int = 4) -> DataFrame:
    """Per topic and minute of arrival: records, how many were invalid, on time, late or dropped, and the largest lag.

    Each topic is a stream of its own.  ``M`` is the largest time of its earlier valid records, a record's lag is
    ``M`` less its own time, and invalid records move nothing.  Every micro-batch adds its part of each minute to
    the table, in place of an earlier attempt; ``read_minutes`` puts the parts together at any time.
    """
    st = WindowSettings.seconds(size_seconds, delay_seconds, lateness_seconds)
    work = work or new_run_dir(spark, "topic-health")
    store = BatchStore(f"{work}/out")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows, last = new_records(batch, store, batch_id, list(RECORD_KEY))
        decoded = decode_flagged(rows.select("topic", *ARRIVAL_ORDER, "value"), keep=["topic", *ARRIVAL_ORDER])
        records = decoded.select("topic", *ARRIVAL_ORDER, "error", millis("event_time").alias("t")).persist()
        try:
            scanned = running(records, list(ARRIVAL_ORDER), [Scan("M", "t", "max", inclusive=False)], ["topic"],
                              blocks=blocks_for(records, records.count()))
            newest = records.groupBy("topic").agg(F.max("t").alias("newest")).where("newest is not null")
            known = store.latest_before(spark, NEWEST, batch_id)
            if known is not None:
                # One row per topic.
                scanned = join_keyed(scanned, known, ["topic"]).withColumn("M", F.greatest("M", "newest")).drop("newest")
                newest = newest.unionByName(known).groupBy("topic").agg(F.max("newest").alias("newest"))
            judged = lt.classify(scanned, st).withColumn("valid", F.col("error").isNull())
            minutes = judged.groupBy("topic", F.date_trunc("minute", "append_time").alias("minute_start")).agg(
                F.count(F.lit(1)).alias("records"), F.count_if(~F.col("valid")).alias("invalid"),
                *[F.count_if(F.col("valid") & (F.col("status") == status)).alias(status) for status in (lt.ON_TIME, lt.LATE, lt.DROPPED)],
                F.max(F.when(F.col("valid"), F.col("M") - F.col("t"))).alias("max_lag_ms"))
            store.write(minutes, MINUTES, batch_id)
            store.write(newest, NEWEST, batch_id)
            save_reader_position(records, last, store, batch_id, 0)
        finally:
            records.unpersist()

    follow_topic(spark, folder, work, each_batch, source, steps=steps)
    return read_minutes(spark, work)


def read_minutes(spark: SparkSession, work: str) -> DataFrame:
    """The table of a job's ``work`` folder as of its last micro-batch, one row per topic and minute."""
    parts = BatchStore(f"{work}/out").read_all(spark, MINUTES, SCHEMA)
    return parts.groupBy("topic", "minute_start").agg(*[F.sum(name).alias(name) for name in COUNTS], F.max("max_lag_ms").alias("max_lag_ms"))
