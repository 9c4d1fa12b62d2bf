"""Reading the window job's own log back: summary lines into rows, and settled counts per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watermill.operators.scan import Scan, running
from watermill.settings import materialize
from watermill.sources.tables import table

RESULTS_LOGGER = "window.results"
# A whole summary line: Window[<instant> - <instant>]: count=<n>, instants in UTC ending in Z.
_INSTANT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?Z"
SUMMARY_PATTERN = rf"\AWindow\[({_INSTANT}) - ({_INSTANT})\]: count=([0-9]+)\z"


def parse_summaries(df: DataFrame) -> DataFrame:
    """Rows of ``job_id, log_time, window_start, window_end, event_count`` from whole summary lines."""
    msg = F.col("message")
    ok = (F.col("logger") == RESULTS_LOGGER) & msg.rlike(SUMMARY_PATTERN)
    kept = df.where(ok)
    start = F.try_to_timestamp(F.regexp_extract(msg, SUMMARY_PATTERN, 1))
    end = F.try_to_timestamp(F.regexp_extract(msg, SUMMARY_PATTERN, 2))
    count = F.regexp_extract(msg, SUMMARY_PATTERN, 3).try_cast("bigint")
    out = kept.select("job_id", "log_time", start.alias("window_start"), end.alias("window_end"),
                      count.alias("event_count"))
    return out.where(F.col("window_start").isNotNull() & F.col("window_end").isNotNull()
                     & F.col("event_count").isNotNull())


def parse_window_log(spark: SparkSession, folder: str) -> DataFrame:
    """Logged window summaries turned back into window bounds and counts (repeated rows once)."""
    log = table(spark, folder, "window_log", ["log_time", "job_id", "host", "level", "logger", "message"])
    # Whole-row copies are removed after the cheap logger filter, so only result lines shuffle.
    results = log.where(F.col("logger") == RESULTS_LOGGER).dropDuplicates()
    return parse_summaries(results)


def settle_window_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per job and window: number of results, first and last logged count (the last replaces the rest).

    Results of one window are ordered by ``log_time`` and, for equal times, by count.  The
    first and last come from ``min_by``/``max_by`` over a struct of both, so the aggregate is
    partial before the shuffle and no window's results gather in one buffer.
    """
    rows = parse_window_log(spark, folder)
    key = F.struct("log_time", "event_count")
    return rows.groupBy("job_id", "window_start").agg(
        F.max("window_end").alias("window_end"),
        F.count(F.lit(1)).alias("firings"),
        F.min_by("event_count", key).alias("first_count"),
        F.max_by("event_count", key).alias("last_count"),
    ).select("job_id", "window_start", "window_end", "firings", "first_count",
             F.col("last_count").alias("final_count"))


def job_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per job: its first and last log line, windows, settled events, corrections, silent time and errors.

    Silent time lies between a job's earliest window start and latest window end, but in none of its windows;
    it is null for a job without a window that ends after its start.  Jobs that logged no result are listed too.
    """
    log = table(spark, folder, "window_log", ["log_time", "job_id", "host", "level", "logger", "message"])
    jobs = log.groupBy("job_id").agg(F.min("log_time").alias("first_log"), F.max("log_time").alias("last_log"))
    # Only error lines are shuffled to find rows that repeat.
    errors = log.where(F.col("level") == "ERROR").dropDuplicates().groupBy("job_id").agg(F.count(F.lit(1)).alias("errors"))

    settled = materialize(settle_window_log(spark, folder))
    results = settled.groupBy("job_id").agg(F.count(F.lit(1)).alias("windows"), F.sum("final_count").alias("events"),
                                            (F.sum("firings") - F.count(F.lit(1))).alias("corrections"))
    # One row for each start, with the latest end of its windows.
    spans = settled.where("window_end > window_start").select(
        "job_id", F.unix_micros("window_start").alias("start"), F.unix_micros("window_end").alias("end"))
    covered = running(spans, "start", [Scan("until", "end", "max", inclusive=False)], ["job_id"])
    gap = F.greatest(F.col("start") - F.coalesce("until", "start"), F.lit(0))
    silent = covered.groupBy("job_id").agg(F.floor(F.sum(gap) / 1000).cast("bigint").alias("silent_ms"))

    report = jobs.join(results, "job_id", "left").join(silent, "job_id", "left").join(errors, "job_id", "left")
    return report.na.fill(0, ["windows", "events", "corrections", "errors"]).select(
        "job_id", "first_log", "last_log", "windows", "events", "corrections", "silent_ms", "errors")
