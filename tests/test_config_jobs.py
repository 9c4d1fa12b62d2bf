"""Setting backtests checked against plain SQL, and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, duck
from watermill.plans import config_jobs as jobs
from watermill.plans import config_sql as sql
from watermill.plans.producer_jobs import resolve_job_configs


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,statement", [
    ("backtest_watermark_settings", jobs.backtest_watermark_settings, sql.BACKTEST_WATERMARK_SETTINGS_SQL),
    ("window_counts_by_config", jobs.window_counts_by_config, sql.WINDOW_COUNTS_BY_CONFIG_SQL),
], ids=["backtest", "counts"])
def test_matches_sql(spark, request, which, name, job, statement):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), duck(folder), statement)


def test_backtest_laws(spark, sf001):
    rows = jobs.backtest_watermark_settings(spark, sf001).collect()
    cfg = {r.config_id: r for r in resolve_job_configs(spark, sf001).collect()}
    assert {r.config_id for r in rows} == {c for c, r in cfg.items() if r.valid}
    for r in rows:
        assert r.events == r.on_time + r.late + r.dropped
        if cfg[r.config_id].lateness_seconds == 0:
            assert r.late == 0


def test_resolve_job_configs_defaults(spark, sf001):
    rows = {r.config_id: r for r in resolve_job_configs(spark, sf001).collect()}
    assert rows[9].lateness_seconds == 5 and rows[10].watermark_seconds == 5
    assert all(r.valid == (r.window_seconds > 0 and r.lateness_seconds >= 0 and r.watermark_seconds >= 0)
               for r in rows.values())
    assert resolve_job_configs(spark, sf001).where(F.col("valid").isNull()).count() == 0
