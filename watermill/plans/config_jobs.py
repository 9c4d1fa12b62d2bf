"""Backtests of stored window-job settings on the recorded topics.

The watermark ``M`` depends only on a topic's arrival order, not on a setting, so it is
computed once per topic and written once; each valid setting of that topic then judges the
same events.  The settings table is small and fixed (one row per stored setting), so every
event is paired with the settings of its own topic through an equi-join on ``topic``; the
pairs are never written, only aggregated (partially, before any shuffle) into window tallies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watermill.operators import lateness as lt
from watermill.plans.producer_jobs import resolve_job_configs
from watermill.plans.topic_jobs import ARRIVAL_ORDER, decoded_records, ordered_valid_events
from watermill.settings import SettingColumns, materialize
from watermill.sources.tables import messages, unique_messages

SETTING_KEYS = ["config_id", "size_ms", "delay_ms", "lateness_ms"]


def valid_settings(spark: SparkSession, folder: str) -> DataFrame:
    cfg = resolve_job_configs(spark, folder).where(F.col("valid"))
    return cfg.select("config_id", "topic", (F.col("window_seconds") * 1000).alias("size_ms"),
                      (F.col("watermark_seconds") * 1000).alias("delay_ms"),
                      (F.col("lateness_seconds") * 1000).alias("lateness_ms"))


def ordered_topic_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records of every topic with arrival position ``seq``, ``t`` and ``M``, written once."""
    df = unique_messages(messages(spark, folder, ["topic", *ARRIVAL_ORDER, "value"]))
    events = ordered_valid_events(decoded_records(df, ["topic", *ARRIVAL_ORDER]), keys=["topic"])
    return materialize(events.select("topic", "seq", "t", "M"))


def topic_ends(events: DataFrame) -> DataFrame:
    """Largest event time of each topic (a window can have closed only below it)."""
    return events.groupBy("topic").agg(F.max("t").alias("_t_end"))


def setting_statuses(spark: SparkSession, folder: str, events: DataFrame | None = None) -> DataFrame:
    """Every valid record of every topic, judged under each valid setting of its topic."""
    # The ordered events are written once (one row per record); the pairing with settings
    # stays lazy, since every consumer aggregates it right away.
    events = events if events is not None else ordered_topic_events(spark, folder)
    paired = events.join(valid_settings(spark, folder), "topic")
    return lt.classify(paired, SettingColumns())


def backtest_watermark_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid setting: events on time, late and dropped, windows fired and windows left open."""
    events = ordered_topic_events(spark, folder)
    status = setting_statuses(spark, folder, events)
    keys = ["topic", *SETTING_KEYS]
    tallies = lt.window_tallies(status, keys)
    closed = F.col("_t_end") >= F.col("w_end") + F.col("delay_ms")
    per_window = tallies.join(topic_ends(events), "topic")
    fired = (F.col("late") > 0) | ((F.col("on_time") > 0) & closed)
    open_ = (F.col("on_time") > 0) & ~closed
    per_config = per_window.groupBy("config_id").agg(
        (F.sum("on_time") + F.sum("late") + F.sum("dropped")).alias("events"),
        F.sum("on_time").alias("on_time"), F.sum("late").alias("late"), F.sum("dropped").alias("dropped"),
        F.count(F.when(fired, 1)).alias("windows_fired"), F.count(F.when(open_, 1)).alias("open_windows"))
    # Every valid setting reports, also one whose topic holds no valid record.
    cols = ["events", "on_time", "late", "dropped", "windows_fired", "open_windows"]
    return valid_settings(spark, folder).select("config_id").join(per_config, "config_id", "left").select(
        "config_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def window_counts_by_config(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid setting, the settled count of every window of its topic that fired."""
    events = ordered_topic_events(spark, folder)
    st = SettingColumns()
    tallies = lt.window_tallies(setting_statuses(spark, folder, events), ["topic", *SETTING_KEYS])
    counted = tallies.withColumn("event_count", F.col("on_time") + F.col("late")).join(topic_ends(events), "topic")
    fired = counted.where((F.col("late") > 0) | ((F.col("on_time") > 0)
                                                 & (F.col("_t_end") >= F.col("w_end") + st.columns()[1])))
    return lt.with_bounds(fired).select("config_id", "window_start", "window_end", "event_count")
