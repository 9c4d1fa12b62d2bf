"""Window-job backtests over the landed ``arrivals`` table.

``arrivals`` holds events in arrival order (``seq``).  Rows sharing a ``seq`` are copies of
one landed row and count once; rows without an event time are ignored; redeliveries (same
event id, new ``seq``) count again.  Every job here reads only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watermill.functions.timefmt import from_millis, iso_instant, millis
from watermill.operators import lateness as lt
from watermill.operators import sessions
from watermill.operators.windows import assign_windows as add_windows
from watermill.operators.windows import tumbling_counts as count_windows
from watermill.operators.windows import with_millis
from watermill.settings import WindowSettings, materialize
from watermill.sources.tables import arrivals, unique_arrivals


def counted_arrivals(spark: SparkSession, folder: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """``seq``, ``t`` (ms) and ``columns`` of arrivals that have an event time (copies not yet removed)."""
    df = arrivals(spark, folder, ["seq", "event_time", *[c for c in columns if c not in ("seq", "event_time")]])
    return with_millis(df)


def arrival_statuses(spark: SparkSession, folder: str, st: WindowSettings, columns: tuple[str, ...] = (),
                     *, shared: bool = False) -> DataFrame:
    """Counted arrivals, copies removed, with ``M``, window bounds and ``status``.

    With ``shared`` the table is written once (checkpoint) because several consumers read it.
    """
    status = lt.statuses(counted_arrivals(spark, folder, columns), st)
    return materialize(status) if shared else status


def event_time_millis(spark: SparkSession, folder: str) -> DataFrame:
    """Each arrival's event time floored to the millisecond, as a count and as a timestamp."""
    df = unique_arrivals(arrivals(spark, folder, ["seq", "event_time"]))
    return df.select("seq", millis("event_time").alias("event_ms"), from_millis(millis("event_time")).alias("event_time_ms"))


def assign_windows(spark: SparkSession, folder: str, size_seconds: int = 10) -> DataFrame:
    """The epoch-aligned tumbling window of every counted arrival."""
    st = WindowSettings.seconds(size_seconds)
    df = unique_arrivals(counted_arrivals(spark, folder))
    return add_windows(df, st.size_ms).select("seq", "window_start", "window_end")


def tumbling_counts(spark: SparkSession, folder: str, size_seconds: int = 10) -> DataFrame:
    """Events per tumbling window, ignoring arrival order; empty windows have no row."""
    st = WindowSettings.seconds(size_seconds)
    return count_windows(unique_arrivals(counted_arrivals(spark, folder)), st.size_ms)


def watermarks(spark: SparkSession, folder: str, delay_seconds: int = 5) -> DataFrame:
    """For each arrival, the largest earlier event time and the watermark ``M - O - 1 ms``."""
    delay_ms = int(delay_seconds * 1000)
    df = lt.with_max_before(counted_arrivals(spark, folder))
    return df.select("seq", from_millis("M").alias("max_before"),
                     from_millis(F.col("M") - F.lit(delay_ms + 1)).alias("watermark"))


def lateness_status(spark: SparkSession, folder: str, size_seconds: int = 10, delay_seconds: int = 5,
                    lateness_seconds: int = 5) -> DataFrame:
    """Each arrival classified as on time, late but accepted, or dropped."""
    st = WindowSettings.seconds(size_seconds, delay_seconds, lateness_seconds)
    return lt.with_bounds(arrival_statuses(spark, folder, st)).select("seq", "window_start", "window_end", "status")


def on_time_firings(spark: SparkSession, folder: str, size_seconds: int = 10, delay_seconds: int = 5,
                    lateness_seconds: int = 5) -> DataFrame:
    """One firing per closed window with its on-time count and the arrival that closed it."""
    st = WindowSettings.seconds(size_seconds, delay_seconds, lateness_seconds)
    fired = lt.on_time_closings(arrival_statuses(spark, folder, st, shared=True), st)
    return lt.with_bounds(fired).select("window_start", "window_end", F.col("on_time").alias("event_count"), "fired_seq")


def window_firings(spark: SparkSession, folder: str, size_seconds: int = 10, delay_seconds: int = 5,
                   lateness_seconds: int = 5) -> DataFrame:
    """The full firing log: on-time firings and one cumulative correction per late event."""
    st = WindowSettings.seconds(size_seconds, delay_seconds, lateness_seconds)
    log = lt.firings(arrival_statuses(spark, folder, st, shared=True), st)
    return lt.with_bounds(log).select("window_start", "window_end", "event_count", "firing", "fired_seq")


def window_firings_by_user(spark: SparkSession, folder: str, size_seconds: int = 10, delay_seconds: int = 5,
                           lateness_seconds: int = 5) -> DataFrame:
    """The firing log with every user's own windows, under one watermark for the whole stream.

    Any user's arrival can close a window, so closings are found once per window and joined to the
    users who have on-time events in it.  Arrivals without a user move the watermark only.
    """
    st = WindowSettings.seconds(size_seconds, delay_seconds, lateness_seconds)
    status = arrival_statuses(spark, folder, st, ("user_id",), shared=True)
    owned = status.where(F.col("user_id").isNotNull())
    tallies = lt.window_tallies(owned, ["user_id"])
    closings = lt.on_time_closings(status, st).select("w_start", "fired_seq")
    on_time = tallies.where(F.col("on_time") > 0).join(closings, "w_start").select(
        "user_id", "w_start", "w_end", F.col("on_time").alias("event_count"), F.lit(lt.ON_TIME).alias("firing"), "fired_seq")
    late = lt.late_firings(owned, tallies, ["user_id"]).withColumn("firing", F.lit(lt.LATE))
    return lt.with_bounds(on_time.unionByName(late)).select(
        "user_id", "window_start", "window_end", "event_count", "firing", "fired_seq")


def final_counts(spark: SparkSession, folder: str, size_seconds: int = 10, delay_seconds: int = 5,
                 lateness_seconds: int = 5, flush: bool = False) -> DataFrame:
    """Settled count of every window that fired (its last firing); dropped events never count."""
    st = WindowSettings.seconds(size_seconds, delay_seconds, lateness_seconds)
    settled = lt.settled_counts(arrival_statuses(spark, folder, st, shared=not flush), st, flush=flush)
    return lt.with_bounds(settled).select("window_start", "window_end", "event_count")


def final_counts_flushed(spark: SparkSession, folder: str, size_seconds: int = 10, delay_seconds: int = 5,
                         lateness_seconds: int = 5) -> DataFrame:
    """Settled counts when the input is closed at its end, so the newest windows report too."""
    return final_counts(spark, folder, size_seconds, delay_seconds, lateness_seconds, flush=True)


def dropped_events(spark: SparkSession, folder: str, size_seconds: int = 10, delay_seconds: int = 5,
                   lateness_seconds: int = 5) -> DataFrame:
    """Arrivals discarded as too late, with how far past the lateness limit they came."""
    st = WindowSettings.seconds(size_seconds, delay_seconds, lateness_seconds)
    df = arrival_statuses(spark, folder, st, ("event_id",)).where(F.col("status") == lt.DROPPED)
    past = F.col("M") - (F.col("w_end") + F.lit(st.delay_ms + st.lateness_ms))
    return lt.with_bounds(df).select("seq", "event_id", "window_start", "window_end", past.alias("past_ms"))


def late_corrections(spark: SparkSession, folder: str, size_seconds: int = 10, delay_seconds: int = 5,
                     lateness_seconds: int = 5) -> DataFrame:
    """For windows corrected by late events: first reported count, settled count and number of corrections."""
    st = WindowSettings.seconds(size_seconds, delay_seconds, lateness_seconds)
    tallies = lt.window_tallies(arrival_statuses(spark, folder, st)).where(F.col("late") > 0)
    first = F.when(F.col("on_time") > 0, F.col("on_time")).otherwise(F.lit(1)).cast("bigint")
    return lt.with_bounds(tallies).select(
        "window_start", "window_end", first.alias("first_count"),
        (F.col("on_time") + F.col("late")).alias("final_count"), F.col("late").alias("corrections"))


def summary_line(start: str = "window_start", end: str = "window_end", count: str = "event_count"):
    """The job's summary text ``Window[<start> - <end>]: count=<n>`` with UTC ISO-8601 bounds."""
    return F.concat(F.lit("Window["), iso_instant(start, micros=False), F.lit(" - "),
                    iso_instant(end, micros=False), F.lit("]: count="), F.col(count).cast("string"))


def window_summaries(spark: SparkSession, folder: str, size_seconds: int = 10, delay_seconds: int = 5,
                     lateness_seconds: int = 5) -> DataFrame:
    """Each settled window count rendered as the job's one-line summary, also written in full to the log."""
    from watermill.sources.console import log_lines

    counts = final_counts(spark, folder, size_seconds, delay_seconds, lateness_seconds)
    lines = materialize(counts.select("window_start", summary_line().alias("line")))
    log_lines(lines)
    return lines


def firing_delay(spark: SparkSession, folder: str, size_seconds: int = 10, delay_seconds: int = 5,
                 lateness_seconds: int = 5) -> DataFrame:
    """Event time that passed after each window's end before the arrival that closed it."""
    st = WindowSettings.seconds(size_seconds, delay_seconds, lateness_seconds)
    fired = lt.on_time_closings(arrival_statuses(spark, folder, st, shared=True), st)
    return lt.with_bounds(fired).select("window_start", "window_end", "fired_seq",
                                        (F.col("closing_t") - F.col("w_end")).alias("delay_ms"))


def lateness_by_hour(spark: SparkSession, folder: str, size_seconds: int = 10, delay_seconds: int = 5,
                     lateness_seconds: int = 5) -> DataFrame:
    """Per UTC hour of event time: on-time, late and dropped arrivals and the dropped share."""
    st = WindowSettings.seconds(size_seconds, delay_seconds, lateness_seconds)
    df = arrival_statuses(spark, folder, st)
    hour = F.col("t") - F.pmod(F.col("t"), F.lit(3_600_000))
    s = F.col("status")
    out = df.groupBy(hour.alias("_h")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(s == lt.ON_TIME, 1)).alias("on_time"),
        F.count(F.when(s == lt.LATE, 1)).alias("late"),
        F.count(F.when(s == lt.DROPPED, 1)).alias("dropped"))
    return out.select(from_millis("_h").alias("hour_start"), "events", "on_time", "late", "dropped",
                      (F.col("dropped") / F.col("events")).alias("dropped_share"))


# Lag buckets of the lateness profile: name and upper bound in ms (inclusive), in order.
LAG_BUCKETS = (("le_0", 0), ("to_1s", 1_000), ("to_5s", 5_000), ("to_10s", 10_000), ("to_1m", 60_000),
               ("to_10m", 600_000), ("to_1h", 3_600_000))


def arrival_lags(spark: SparkSession, folder: str) -> DataFrame:
    """``seq`` and ``lag`` = ``M - t`` in ms for every counted arrival (null lag for the first)."""
    df = lt.with_max_before(counted_arrivals(spark, folder))
    return df.select("seq", (F.col("M") - F.col("t")).alias("lag"))


def lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of how far arrivals come behind the newest event seen so far, all nine buckets.

    One aggregate pass counts every bucket (so empty buckets still get a row), then the single
    row is unpivoted into one row per bucket.
    """
    lag = F.col("lag")
    conds = [("first", lag.isNull())]
    lower = None
    for name, bound in LAG_BUCKETS:
        cond = lag <= bound if lower is None else (lag > lower) & (lag <= bound)
        conds.append((name, cond))
        lower = bound
    conds.append(("over_1h", lag > lower))
    row = arrival_lags(spark, folder).agg(
        *[F.count(F.when(c, 1)).alias(f"b{i}") for i, (_, c) in enumerate(conds)], F.count(F.lit(1)).alias("total"))
    pairs = ", ".join(f"'{name}', b{i}" for i, (name, _) in enumerate(conds))
    out = row.selectExpr(f"stack({len(conds)}, {pairs}) as (bucket, arrivals)", "total")
    return out.select("bucket", F.col("arrivals").cast("bigint").alias("arrivals"),
                      F.try_divide(F.col("arrivals"), F.col("total")).alias("share"))


def lateness_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles (0.5, 0.9, 0.99, 0.999) of the lag behind the newest event seen so far."""
    qs = [0.5, 0.9, 0.99, 0.999]
    lags = arrival_lags(spark, folder).where(F.col("lag").isNotNull())
    row = lags.select(F.percentile_approx("lag", qs, accuracy).alias("v"))
    return row.select(F.posexplode("v").alias("i", "lag_ms")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"),
        F.col("lag_ms").cast("bigint").alias("lag_ms"))


def tune_watermark_delay(spark: SparkSession, folder: str, size_seconds: int = 10, lateness_seconds: int = 5,
                         target: float = 0.01, max_delay_seconds: int = 3600) -> DataFrame:
    """Smallest whole-second watermark delay whose dropped share stays within ``target``.

    ``M`` and the window end do not depend on the delay, so an arrival is dropped for every
    delay ``O <= (M - end - L) / 1000`` s.  One pass counts arrivals by that limit; a
    suffix sum over at most ``max_delay_seconds + 2`` limits gives the share for every delay.
    """
    st = WindowSettings.seconds(size_seconds, 0, lateness_seconds)
    df = lt.classify(lt.with_max_before(counted_arrivals(spark, folder)), st)
    slack = F.col("M") - F.col("w_end") - F.lit(st.lateness_ms)
    # Largest delay (s) that still drops the arrival; -1 when none does, capped above the candidates.
    limit = F.when(F.col("M").isNull() | (slack < 0), F.lit(-1)).otherwise(
        F.least(F.floor(slack / 1000).cast("bigint"), F.lit(max_delay_seconds + 1)))
    hist = df.groupBy(limit.alias("lim")).agg(F.count(F.lit(1)).alias("n"))
    total = df.select(F.count(F.lit(1))).scalar()
    # Candidate limits 0 .. max+1 (the last collects everything beyond the candidates).
    limits = spark.range(0, max_delay_seconds + 2).select(F.col("id").alias("lim"))
    dense = limits.join(hist, "lim", "left").select("lim", F.coalesce(F.col("n"), F.lit(0)).alias("n"))
    # At most max_delay_seconds + 2 rows: the suffix sum runs on one small partition.
    w = Window.orderBy(F.col("lim").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = dense.withColumn("dropped", F.sum("n").over(w)).where(F.col("lim") <= max_delay_seconds).select(
        F.col("lim").alias("delay_seconds"), F.try_divide(F.col("dropped"), total).alias("dropped_share"))
    ok = shares.where(F.col("dropped_share") <= F.lit(target))
    return ok.agg(F.min("delay_seconds").cast("bigint").alias("delay_seconds"),
                  F.min_by("dropped_share", "delay_seconds").cast("double").alias("dropped_share"))


def merge_firings_into_table(spark: SparkSession, folder: str, table_path: str | None = None,
                             size_seconds: int = 10, delay_seconds: int = 5, lateness_seconds: int = 5) -> DataFrame:
    """Upsert the firing log into a results table keyed by window start; returns the table."""
    from watermill.settings import new_run_dir
    from watermill.sources.results_table import merge_firings

    path = table_path or new_run_dir(spark, "window-results")
    log = window_firings(spark, folder, size_seconds, delay_seconds, lateness_seconds)
    return merge_firings(log, path)


def reconcile_window_counts(spark: SparkSession, folder: str, table_path: str | None = None, size_seconds: int = 10,
                            delay_seconds: int = 5, lateness_seconds: int = 5) -> DataFrame:
    """Recount every window from history, late events included and redeliveries removed, and compare
    the result with what the live job reported.

    An event belongs to the window of its first arrival.  The corrected counts are merged into the
    results table at ``table_path`` as of the last arrival read, so that a repeated repair changes
    nothing and one over more history replaces them.
    """
    from watermill.settings import new_run_dir
    from watermill.sources.results_table import merge_firings

    st = WindowSettings.seconds(size_seconds, delay_seconds, lateness_seconds)
    status = arrival_statuses(spark, folder, st, ("event_id",), shared=True)
    firsts = status.groupBy("event_id").agg(F.min_by("w_start", "seq").alias("w_start"))
    firsts = firsts.groupBy("w_start").agg(F.count(F.lit(1)).alias("events"))
    reported = lt.settled_counts(status, st).select("w_start", F.col("event_count").alias("reported_count"))
    corrected = F.coalesce(F.col("events"), F.lit(0))
    windows = (lt.window_tallies(status).join(firsts, "w_start", "left").join(reported, "w_start", "left")
               .withColumn("corrected_count", corrected)
               .withColumn("redelivered", F.col("on_time") + F.col("late") + F.col("dropped") - corrected))
    windows = materialize(lt.with_bounds(windows).select(
        "window_start", "window_end", "reported_count", "dropped", "redelivered", "corrected_count"))
    merge_firings(windows.select("window_start", "window_end", F.col("corrected_count").alias("event_count"),
                                 status.select(F.max("seq")).scalar().alias("fired_seq")),
                  table_path or new_run_dir(spark, "corrected-counts"))
    return windows


def session_gaps(spark: SparkSession, folder: str, gap_seconds: int = 60, delay_seconds: int = 5,
                 lateness_seconds: int = 5) -> DataFrame:
    """Each user's sessions, split at gaps in event time, with how many events a live job would have taken as on
    time, late or dropped."""
    events = arrivals(spark, folder, ("seq", "user_id", "event_time")).withColumn("t", millis("event_time"))
    found = sessions.session_gaps(events, gap_seconds * 1000, delay_seconds * 1000, lateness_seconds * 1000)
    return found.select("user_id", from_millis("start").alias("session_start"), from_millis("end").alias("session_end"),
                        "events", "on_time", "late", "dropped")
