"""Jobs over producer runs and job settings: effective parameters, generated events, send
orders, publishing, and replays of every run through the window job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watermill.functions.codec import encode_value
from watermill.operators import lateness as lt
from watermill.operators import replay as rp
from watermill.settings import (DEFAULT_LATENESS_SECONDS, DEFAULT_WATERMARK_SECONDS, WindowSettings,
                                materialize, new_run_dir)
from watermill.sources.tables import table
from watermill.sources.topic import is_kafka, write_records


def resolve_producer_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Stored runs with effective parameters: mode matched without regard to case, defaults applied.

    The upper-cased mode must equal a known mode exactly (no trimming); other runs get a null
    mode and ``accepted = false`` and send nothing.
    """
    runs = table(spark, folder, "producer_runs", ["run_id", "topic", "mode", "event_count", "interval_ms", "started_at"])
    mode = F.upper(F.col("mode"))
    known = mode.isin(*rp.MODES)
    return runs.select(
        "run_id", "topic", F.when(known, mode).alias("mode"),
        F.coalesce(F.col("event_count"), F.lit(rp.DEFAULT_EVENT_COUNT)).cast("int").alias("event_count"),
        F.coalesce(F.col("interval_ms"), F.lit(rp.DEFAULT_INTERVAL_MS)).cast("bigint").alias("interval_ms"),
        "started_at", F.coalesce(known, F.lit(False)).alias("accepted"))


def accepted_runs(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_producer_runs(spark, folder).where(F.col("accepted"))


def generate_events(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """The synthetic events of every accepted run, as a table instead of a timed send loop."""
    ev = rp.generate_events(accepted_runs(spark, folder), seed)
    return ev.select("run_id", "i", "event_id", "user_id", "event_type", "event_time")


def replay_normal(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """NORMAL send order of every accepted run's events."""
    ev = rp.generate_events(accepted_runs(spark, folder), seed)
    return rp.replay_normal(ev).select("run_id", "i", F.col("send_index").cast("int"))


def replay_out_of_order(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """OUT_OF_ORDER send order (8-event reorder buffer) of every accepted run's events."""
    ev = rp.generate_events(accepted_runs(spark, folder), seed)
    return rp.replay_out_of_order(ev, seed).select("run_id", "i", "send_index")


def replay_late(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """LATE_EVENTS send order (held events last) of every accepted run's events."""
    ev = rp.generate_events(accepted_runs(spark, folder), seed)
    return rp.replay_late(ev, seed).select("run_id", "i", "held", "send_index")


def sent_events(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Every accepted run's events with ``send_index`` by the run's own mode."""
    return rp.replay(rp.generate_events(accepted_runs(spark, folder), seed), seed)


def _run_statuses(sent: DataFrame, st: WindowSettings) -> DataFrame:
    events = sent.withColumn("t", F.unix_millis("event_time")).withColumn("seq", F.col("send_index").cast("bigint"))
    return lt.statuses(events, st, keys=["run_id"])


def replay_status_counts(spark: SparkSession, folder: str, seed: int = 42, size_seconds: int = 10,
                         delay_seconds: int = 5, lateness_seconds: int = 5) -> DataFrame:
    """Per run: how many of its events the window job takes as on time, late or dropped."""
    st = WindowSettings.seconds(size_seconds, delay_seconds, lateness_seconds)
    status = _run_statuses(sent_events(spark, folder, seed), st)
    s = F.col("status")
    return status.groupBy("run_id", "mode").agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(s == lt.ON_TIME, 1)).alias("on_time"),
        F.count(F.when(s == lt.LATE, 1)).alias("late"), F.count(F.when(s == lt.DROPPED, 1)).alias("dropped"))


def scenario_backtest(spark: SparkSession, folder: str, seed: int = 42, size_seconds: int = 10,
                      delay_seconds: int = 5, lateness_seconds: int = 5) -> DataFrame:
    """Every accepted run replayed through the window job on its own: its firing log."""
    st = WindowSettings.seconds(size_seconds, delay_seconds, lateness_seconds)
    status = materialize(_run_statuses(sent_events(spark, folder, seed), st))
    log = lt.with_bounds(lt.firings(status, st, keys=["run_id"]))
    return log.select("run_id", "window_start", "window_end", "event_count", "firing",
                      F.col("fired_seq").cast("int").alias("cause_index"))


def produce_events_job(spark: SparkSession, folder: str, seed: int = 42, target: str | None = None) -> DataFrame:
    """The producer: each accepted run's events, in its mode's order, published to its topic.

    Records go to ``target``: Kafka servers (``kafka://host:port``), or a folder with one sub-folder
    per topic, written in one job and replaced as a whole, so a retry adds no copies.  Runs with an
    unknown mode send nothing.  Returns the published records.
    """
    out = target or new_run_dir(spark, "produced")
    sent = sent_events(spark, folder, seed)
    records = sent.select("run_id", "topic", F.col("send_index").cast("int").alias("send_index"),
                          F.col("event_id").alias("msg_key"), encode_value().alias("value"))
    if is_kafka(out):
        # Kafka keeps the order of a partition's records only as they were handed to it.
        write_records(records.repartitionByRange("run_id").sortWithinPartitions("run_id", "send_index"), out, topic="topic")
        return records
    records.write.mode("overwrite").partitionBy("topic").parquet(out)
    # Topics are names of folders here; the schema keeps one like "0042" text.
    return spark.read.schema(records.schema).parquet(out).select("run_id", "topic", "send_index", "msg_key", "value")


def resolve_job_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Stored window-job settings with defaults applied and unusable settings marked invalid."""
    cfg = table(spark, folder, "job_configs", ["config_id", "topic", "window_seconds", "lateness_seconds",
                                               "watermark_seconds"])
    late = F.coalesce(F.col("lateness_seconds"), F.lit(DEFAULT_LATENESS_SECONDS)).cast("bigint")
    wm = F.coalesce(F.col("watermark_seconds"), F.lit(DEFAULT_WATERMARK_SECONDS)).cast("bigint")
    return cfg.select("config_id", "topic", F.col("window_seconds").cast("bigint").alias("window_seconds"),
                      late.alias("lateness_seconds"), wm.alias("watermark_seconds"),
                      ((F.col("window_seconds") > 0) & (late >= 0) & (wm >= 0)).alias("valid"))
