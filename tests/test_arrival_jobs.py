"""Window-job backtests over arrivals, checked against plain SQL of the same rules."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql, duck
from watermill.plans import arrival_jobs as jobs
from watermill.plans import arrival_sql as sql

CASES = [
    ("event_time_millis", jobs.event_time_millis, sql.EVENT_TIME_MILLIS_SQL),
    ("assign_windows", jobs.assign_windows, sql.ASSIGN_WINDOWS_SQL),
    ("tumbling_counts", jobs.tumbling_counts, sql.TUMBLING_COUNTS_SQL),
    ("watermarks", jobs.watermarks, sql.WATERMARKS_SQL),
    ("lateness_status", jobs.lateness_status, sql.LATENESS_STATUS_SQL),
    ("on_time_firings", jobs.on_time_firings, sql.ON_TIME_FIRINGS_SQL),
    ("window_firings", jobs.window_firings, sql.WINDOW_FIRINGS_SQL),
    ("final_counts", jobs.final_counts, sql.FINAL_COUNTS_SQL),
    ("final_counts_flushed", jobs.final_counts_flushed, sql.FINAL_COUNTS_FLUSHED_SQL),
    ("dropped_events", jobs.dropped_events, sql.DROPPED_EVENTS_SQL),
    ("late_corrections", jobs.late_corrections, sql.LATE_CORRECTIONS_SQL),
    ("window_summaries", jobs.window_summaries, sql.WINDOW_SUMMARIES_SQL),
    ("firing_delay", jobs.firing_delay, sql.FIRING_DELAY_SQL),
    ("lateness_by_hour", jobs.lateness_by_hour, sql.LATENESS_BY_HOUR_SQL),
    ("lateness_profile", jobs.lateness_profile, sql.LATENESS_PROFILE_SQL),
    ("tune_watermark_delay", jobs.tune_watermark_delay, sql.TUNE_WATERMARK_DELAY_SQL),
    ("merge_firings_into_table", jobs.merge_firings_into_table, sql.MERGE_FIRINGS_INTO_TABLE_SQL),
    ("window_firings_by_user", jobs.window_firings_by_user, sql.WINDOW_FIRINGS_BY_USER_SQL),
    ("reconcile_window_counts", jobs.reconcile_window_counts, sql.RECONCILE_WINDOW_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, statement):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), duck(folder), statement)


def test_merge_is_idempotent(spark, sf001, scratch_dir):
    from tests.compare import rows_of
    from watermill.sources.results_table import merge_firings, read_table

    path = f"{scratch_dir}/merge-twice"
    first = rows_of(jobs.merge_firings_into_table(spark, sf001, table_path=path))
    log = jobs.window_firings(spark, sf001)
    again = rows_of(merge_firings(log, path))
    assert sorted(first) == sorted(again)
    # An older firing of a stored window changes nothing.
    from pyspark.sql import functions as F

    older = log.where(F.col("firing") == "on_time").withColumn("event_count", F.lit(-1)).withColumn(
        "fired_seq", F.col("fired_seq") - 1)
    assert sorted(rows_of(merge_firings(older, path))) == sorted(first)
    assert read_table(spark, path) is not None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lag_quantiles_within_rank_tolerance(spark, request, which):
    folder = request.getfixturevalue(which)
    lags = sorted(r.lag for r in jobs.arrival_lags(spark, folder).collect() if r.lag is not None)
    n = len(lags)
    got = {r.quantile: r.lag_ms for r in jobs.lateness_quantiles_approx(spark, folder).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 0.999}
    for q, value in got.items():
        ranks = [i + 1 for i, v in enumerate(lags) if v == value]
        assert ranks, (q, value)
        assert min(abs(r - q * n) for r in ranks) <= 0.001 * n + 1, (q, value)


def test_repeated_repair_changes_nothing(spark, sf001, scratch_dir):
    from tests.compare import rows_of
    from watermill.sources.results_table import read_table

    path = f"{scratch_dir}/corrected"
    counts = jobs.reconcile_window_counts(spark, sf001, path)
    first = sorted(rows_of(read_table(spark, path)))
    jobs.reconcile_window_counts(spark, sf001, path)
    assert sorted(rows_of(read_table(spark, path))) == first
    assert sorted(rows_of(counts.select("window_start", "corrected_count"))) == [(r[0], r[2]) for r in first]
