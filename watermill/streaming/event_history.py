"""One clean history of a topic's events, kept up to date while records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watermill.functions.codec import decode_flagged
from watermill.settings import new_run_dir
from watermill.streaming.batches import BatchStore
from watermill.streaming.topic_stream import ARRIVAL_ORDER, QUARANTINE_SCHEMA, RECORD_KEY, follow_topic, new_records, save_reader_position

HISTORY, QUARANTINE = "history", "quarantine"
PART_SCHEMA = ("event_id string, first struct<append_time: timestamp, partition: int, offset: bigint, user_id: string, "
               "event_type: string, event_time: timestamp>, deliveries bigint, last_append timestamp")


def live_parts(batches: int) -> list[int]:
    """The micro-batches whose parts together hold everything that the first ``batches`` ones read.

    Part ``n`` holds as many micro-batches, up to ``n``, as the largest power of two that divides
    ``n + 1``.  So few parts are live at any time, and a row is rewritten only as its part doubles.
    """
    parts = []
    while batches > 0:
        parts.append(batches - 1)
        batches &= batches - 1
    return parts


def _settle(deliveries: DataFrame) -> DataFrame:
    """One row per event from parts of its deliveries, in any order."""
    return deliveries.groupBy("event_id").agg(
        F.min("first").alias("first"), F.sum("deliveries").alias("deliveries"), F.max("last_append").alias("last_append"))


def _read_parts(spark: SparkSession, store: BatchStore, parts: list[int]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], PART_SCHEMA)
    return spark.read.schema(PART_SCHEMA).parquet(*[store.path(HISTORY, part) for part in parts])


def event_history_job(spark: SparkSession, folder: str, topic: str = "events", work: str | None = None,
                      source: str | None = None, steps: int = 4) -> DataFrame:
    """Every event of a topic once, as first delivered, with how often and when it was delivered.

    Valid records with equal event ids are deliveries of one event, however far apart they arrive.  Invalid
    records go to the ``quarantine`` table with their error.  Each micro-batch merges its events with those
    earlier parts that its own part replaces, so a retried one writes the same again; ``read_history`` gives
    the table as of the last micro-batch.  With the ``work`` folder of an earlier run the job goes on from there.
    """
    work = work or new_run_dir(spark, "event-history")
    store = BatchStore(f"{work}/out")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows, last = new_records(batch, store, batch_id, list(RECORD_KEY))
        records = rows.select("topic", *ARRIVAL_ORDER, "value").withColumn("_value", F.col("value"))
        decoded = decode_flagged(records, "_value", ["topic", *ARRIVAL_ORDER, "value"]).persist()
        try:
            store.write(decoded.where("error is not null").select("topic", "partition", "offset", "value", "error"), QUARANTINE, batch_id)
            delivered = decoded.where("error is null").select(
                "event_id", F.struct(*ARRIVAL_ORDER, "user_id", "event_type", "event_time").alias("first"),
                F.lit(1).cast("bigint").alias("deliveries"), F.col("append_time").alias("last_append"))
            replaced = sorted(set(live_parts(batch_id)) - set(live_parts(batch_id + 1)))
            store.write(_settle(delivered.unionByName(_read_parts(spark, store, replaced))), HISTORY, batch_id)
            save_reader_position(decoded, last, store, batch_id, 0)
        finally:
            decoded.unpersist()

    follow_topic(spark, folder, work, each_batch, source, topic, steps=steps)
    return read_history(spark, work)


def read_history(spark: SparkSession, work: str) -> DataFrame:
    """The history in a job's ``work`` folder as of its last micro-batch, one row per event."""
    store = BatchStore(f"{work}/out")
    settled = _settle(_read_parts(spark, store, live_parts(store.batches(spark, HISTORY))))
    return settled.select("event_id", "first.user_id", "first.event_type", "first.event_time", "deliveries",
                          F.col("first.append_time").alias("first_append"), "last_append")


def read_quarantine(spark: SparkSession, work: str) -> DataFrame:
    """The invalid records that a job with this ``work`` folder has set aside."""
    return BatchStore(f"{work}/out").read_all(spark, QUARANTINE, QUARANTINE_SCHEMA)
