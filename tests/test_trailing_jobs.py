"""Trailing aggregates checked against plain SQL (window frames and a brute-force self join)."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql, duck
from watermill.plans import trailing_jobs as jobs
from watermill.plans import trailing_sql as sql

CASES = [
    ("trailing_count_30m", jobs.trailing_count_30m, sql.TRAILING_COUNT_30M_SQL),
    ("trailing_count_closed", jobs.trailing_count_closed, sql.TRAILING_COUNT_CLOSED_SQL),
    ("trailing_count_by_user", jobs.trailing_count_by_user, sql.TRAILING_COUNT_BY_USER_SQL),
    ("trailing_aggregates", jobs.trailing_aggregates, sql.TRAILING_AGGREGATES_SQL),
    ("trailing_value_stats", jobs.trailing_value_stats, sql.TRAILING_VALUE_STATS_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, statement):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), duck(folder), statement)
