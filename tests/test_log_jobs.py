"""Window-log parsing checked against plain SQL, plus hand-made odd lines."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_matches_sql, duck
from watermill.plans import log_jobs as jobs
from watermill.plans import log_sql as sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,statement", [
    ("parse_window_log", jobs.parse_window_log, sql.PARSE_WINDOW_LOG_SQL),
    ("settle_window_log", jobs.settle_window_log, sql.SETTLE_WINDOW_LOG_SQL),
], ids=["parse", "settle"])
def test_matches_sql(spark, request, which, name, job, statement):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), duck(folder), statement)


def test_only_whole_summary_lines(spark):
    t = dt.datetime(2026, 3, 7, 0, 0, 0)
    # Made-up log lines: a good one, a cut-short one, one with a trailing line and a different logger.
    lines = [
        ("window.results", "Window[2026-03-07T00:50:00Z - 2026-03-07T00:50:10Z]: count=91"),
        ("window.results", "Window[2026-03-07T00:50:00.500Z - 2026-03-07T00:50:10Z]: count=3"),
        ("window.results", "Window[2026-03-07T00:50:00Z - 2026-03-07T00:50:10Z]: cou"),
        ("window.results", "Window[2026-03-07T00:50:00Z - 2026-03-07T00:50:10Z]: count=7\nat x.y"),
        ("window.results", "Window[2026-03-07T00:50:00Z - 2026-03-07T00:50:10Z]: count=-1"),
        ("source.reader", "Window[2026-03-07T00:50:00Z - 2026-03-07T00:50:10Z]: count=5"),
    ]
    df = spark.createDataFrame([(t, "j", "h", "INFO", lg, m) for lg, m in lines],
                               "log_time timestamp, job_id string, host string, level string, logger string, message string")
    got = [(r.window_start, r.event_count) for r in jobs.parse_summaries(df).collect()]
    assert sorted(got) == [(dt.datetime(2026, 3, 7, 0, 50), 91), (dt.datetime(2026, 3, 7, 0, 50, 0, 500000), 3)]
