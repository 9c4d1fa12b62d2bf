"""Plain SQL statements of the window-log jobs, for checking them on small tables."""

from __future__ import annotations

_PARSED = r"""
WITH r AS (SELECT DISTINCT * FROM window_log WHERE logger = 'window.results'),
p AS (SELECT job_id, log_time,
             regexp_extract(message, '^Window\[([^ ]+) - ([^\]]+)\]: count=([0-9]+)$', 1) AS a,
             regexp_extract(message, '^Window\[([^ ]+) - ([^\]]+)\]: count=([0-9]+)$', 2) AS b,
             regexp_extract(message, '^Window\[([^ ]+) - ([^\]]+)\]: count=([0-9]+)$', 3) AS n
      FROM r
      WHERE regexp_full_match(message,
        'Window\[[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z - [0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\]: count=[0-9]+')),
q AS (SELECT job_id, log_time, try_cast(a AS TIMESTAMPTZ) AS window_start, try_cast(b AS TIMESTAMPTZ) AS window_end,
             try_cast(n AS BIGINT) AS event_count FROM p)"""

PARSE_WINDOW_LOG_SQL = _PARSED + """
SELECT * FROM q WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND event_count IS NOT NULL"""

SETTLE_WINDOW_LOG_SQL = _PARSED + """
SELECT job_id, window_start, max(window_end) AS window_end, count(*) AS firings,
       arg_min(event_count, (log_time, event_count)) AS first_count,
       arg_max(event_count, (log_time, event_count)) AS final_count
FROM q WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND event_count IS NOT NULL
GROUP BY job_id, window_start"""


JOB_RUN_REPORT_SQL = "WITH s AS (" + SETTLE_WINDOW_LOG_SQL + """),
u AS (SELECT job_id, epoch_us(window_start) AS a, epoch_us(window_end) AS b FROM s WHERE window_end > window_start),
g AS (SELECT job_id, a - max(b) OVER (PARTITION BY job_id ORDER BY a ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap FROM u),
silent AS (SELECT job_id, CAST(floor(coalesce(sum(gap) FILTER (WHERE gap > 0), 0) / 1000) AS BIGINT) AS silent_ms FROM g GROUP BY job_id),
r AS (SELECT job_id, count(*) AS windows, sum(final_count) AS events, sum(firings) - count(*) AS corrections FROM s GROUP BY job_id),
l AS (SELECT job_id, min(log_time) AS first_log, max(log_time) AS last_log, count(*) FILTER (WHERE level = 'ERROR') AS errors
      FROM (SELECT DISTINCT * FROM window_log) GROUP BY job_id)
SELECT job_id, first_log, last_log, CAST(coalesce(windows, 0) AS BIGINT) AS windows, CAST(coalesce(events, 0) AS BIGINT) AS events,
       CAST(coalesce(corrections, 0) AS BIGINT) AS corrections, silent_ms, errors
FROM l LEFT JOIN r USING (job_id) LEFT JOIN silent USING (job_id)"""
