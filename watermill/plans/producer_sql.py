"""Plain SQL statements of the setting and run resolution, for checking them on small tables."""

from __future__ import annotations

RESOLVE_PRODUCER_RUNS_SQL = """
SELECT run_id, topic,
       CASE WHEN upper(mode) IN ('NORMAL', 'OUT_OF_ORDER', 'LATE_EVENTS') THEN upper(mode) END AS mode,
       CAST(coalesce(event_count, 40) AS INTEGER) AS event_count, CAST(coalesce(interval_ms, 400) AS BIGINT) AS interval_ms,
       started_at, coalesce(upper(mode) IN ('NORMAL', 'OUT_OF_ORDER', 'LATE_EVENTS'), false) AS accepted
FROM producer_runs"""

RESOLVE_JOB_CONFIGS_SQL = """
SELECT config_id, topic, window_seconds, coalesce(lateness_seconds, 5) AS lateness_seconds,
       coalesce(watermark_seconds, 5) AS watermark_seconds,
       window_seconds > 0 AND coalesce(lateness_seconds, 5) >= 0 AND coalesce(watermark_seconds, 5) >= 0 AS valid
FROM job_configs"""

REPLAY_NORMAL_SQL = """
WITH r AS (SELECT run_id, coalesce(event_count, 40) AS n FROM producer_runs
           WHERE upper(mode) IN ('NORMAL', 'OUT_OF_ORDER', 'LATE_EVENTS'))
SELECT run_id, CAST(i AS INTEGER) AS i, CAST(i AS INTEGER) AS send_index
FROM (SELECT run_id, unnest(range(n)) AS i FROM r)"""
