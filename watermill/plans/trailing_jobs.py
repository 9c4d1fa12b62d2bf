"""Trailing 30-minute aggregates for every arrival (arrival order plays no part)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watermill.functions.codec import decode_flagged
from watermill.functions.timefmt import from_millis, millis
from watermill.operators import trailing as tr
from watermill.operators.scan import Cuts, cut_points, join_keyed
from watermill.operators.trailing_quantiles import trailing_quantiles
from watermill.plans.arrival_jobs import counted_arrivals
from watermill.settings import materialize
from watermill.sources.tables import messages, table, topic_records, unique_arrivals, unique_messages

MINUTE_MS = 60_000


def time_cuts(spark: SparkSession, folder: str) -> Cuts:
    """Scan block boundaries in event time from a plain scan of the arrival times.

    Copies of a row do not move quantiles, so the boundaries need no de-duplication shuffle.
    """
    return cut_points(counted_arrivals(spark, folder).select("t"), "t")


def trailing_count_30m(spark: SparkSession, folder: str, span_minutes: float = 30) -> DataFrame:
    """For every event, the number of events in exactly the last 30 minutes of event time up to it."""
    df = unique_arrivals(counted_arrivals(spark, folder))
    return tr.trailing_count(df, int(span_minutes * MINUTE_MS), cuts=time_cuts(spark, folder)).select(
        "seq", "trailing_count")


def trailing_count_closed(spark: SparkSession, folder: str, span_minutes: float = 30) -> DataFrame:
    """The trailing count with the frame closed at its far end: an event exactly 30 minutes earlier counts."""
    df = unique_arrivals(counted_arrivals(spark, folder))
    return tr.trailing_count(df, int(span_minutes * MINUTE_MS), closed=True, cuts=time_cuts(spark, folder)).select(
        "seq", "trailing_count")


def trailing_count_by_user(spark: SparkSession, folder: str, span_minutes: float = 30) -> DataFrame:
    """For every event with a user, the same user's events in the last 30 minutes (users as exact text)."""
    df = unique_arrivals(counted_arrivals(spark, folder, ("user_id",))).where(F.col("user_id").isNotNull())
    out = tr.trailing_count(df, int(span_minutes * MINUTE_MS), keys=["user_id"], cuts=time_cuts(spark, folder))
    return out.select("seq", "user_id", "trailing_count")


def trailing_aggregates(spark: SparkSession, folder: str, span_minutes: float = 30) -> DataFrame:
    """For every event: events, distinct users and the oldest event time in its trailing 30 minutes."""
    df = materialize(unique_arrivals(counted_arrivals(spark, folder, ("user_id",))))
    return tr.trailing_aggregates(df, int(span_minutes * MINUTE_MS))


def trailing_value_stats(spark: SparkSession, folder: str, span_minutes: float = 30) -> DataFrame:
    """For every event: count, sum, smallest, largest and average value of its trailing 30 minutes.

    Every row with a time counts, repeated rows too.
    """
    rows = table(spark, folder, "events", ["event_id", "ts", "value"]).where(F.col("ts").isNotNull())
    rows = rows.select("event_id", "value", millis(F.col("ts").cast("timestamp")).alias("t"))
    frames = tr.trailing_frames(rows, int(span_minutes * MINUTE_MS), ["value"])
    return join_keyed(rows.select("event_id", "t"), frames, ["t"]).select(
        "event_id", from_millis("t").alias("event_time"), F.col("trailing_values_value").alias("value_count"),
        *[F.col(f"trailing_{name}_value").alias(f"value_{name}") for name in ("sum", "min", "max", "avg")])


def last_view_before_click(spark: SparkSession, folder: str, span_minutes: float = 30) -> DataFrame:
    """For every click, the same user's latest view in the 30 minutes up to it, if there is one.

    Only rows whose type is exactly ``click`` or ``view`` take part, whatever order they arrived in.
    """
    df = counted_arrivals(spark, folder, ("user_id", "event_type"))
    rows = unique_arrivals(df.where(F.col("user_id").isNotNull() & F.col("event_type").isin("click", "view")))
    found = tr.with_latest(rows, F.col("event_type") == "view", int(span_minutes * MINUTE_MS), ["user_id"], out="view")
    return found.where("event_type = 'click'").select(
        "seq", "user_id", from_millis("t").alias("event_time"), F.col("view.seq").alias("view_seq"),
        (F.col("t") - F.col("view.t")).alias("gap_ms"))


def trailing_delay_quantiles(spark: SparkSession, folder: str, topic: str = "events", span_minutes: float = 30) -> DataFrame:
    """For every valid record of a topic: the median and 95th percentile of delivery delay in its trailing 30 minutes.

    A record's delay is the time from its event to its arrival.  Redeliveries count again; both figures are
    delays of the frame whose rank is off by less than 1 % of its records.
    """
    records = unique_messages(topic_records(messages(spark, folder, ["topic", "partition", "offset", "append_time", "value"]), topic))
    decoded = decode_flagged(records, keep=["partition", "offset", "append_time"]).where(F.col("error").isNull())
    rows = materialize(decoded.select("partition", "offset", millis("event_time").alias("t"),
                                      (millis("append_time") - millis("event_time")).alias("delay")))
    frames = trailing_quantiles(rows, "delay", (0.5, 0.95), int(span_minutes * MINUTE_MS))
    return rows.join(frames, "t").select(
        "partition", "offset", from_millis("t").alias("event_time"), F.col("trailing_count").alias("event_count"),
        F.col("trailing_quantiles")[0].alias("p50_ms"), F.col("trailing_quantiles")[1].alias("p95_ms"))
