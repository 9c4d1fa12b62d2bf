"""Plain SQL statements of the trailing aggregates, for checking them on small tables."""

from __future__ import annotations

from watermill.plans.arrival_sql import _floor_ms

_COUNTED = f"""
WITH a AS (SELECT seq, any_value(user_id) AS user_id, any_value(event_time) AS event_time FROM arrivals GROUP BY seq),
c AS (SELECT seq, user_id, {_floor_ms("epoch_us(event_time)")} AS t FROM a WHERE event_time IS NOT NULL)"""

TRAILING_COUNT_30M_SQL = _COUNTED + """
SELECT seq, count(*) OVER (ORDER BY t RANGE BETWEEN 1799999 PRECEDING AND CURRENT ROW) AS trailing_count FROM c"""

TRAILING_COUNT_CLOSED_SQL = _COUNTED + """
SELECT seq, count(*) OVER (ORDER BY t RANGE BETWEEN 1800000 PRECEDING AND CURRENT ROW) AS trailing_count FROM c"""

TRAILING_COUNT_BY_USER_SQL = _COUNTED + """
SELECT seq, user_id, count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 1799999 PRECEDING AND CURRENT ROW)
  AS trailing_count FROM c WHERE user_id IS NOT NULL"""

TRAILING_AGGREGATES_SQL = _COUNTED + """
SELECT x.seq, count(*) AS trailing_count, count(DISTINCT y.user_id) AS trailing_users,
       make_timestamp(min(y.t) * 1000) AS oldest_time
FROM c x JOIN c y ON y.t > x.t - 1800000 AND y.t <= x.t GROUP BY x.seq"""

TRAILING_VALUE_STATS_SQL = f"""
WITH e AS (SELECT event_id, value, {_floor_ms("epoch_us(ts)")} AS t FROM events WHERE ts IS NOT NULL)
SELECT event_id, make_timestamp(t * 1000) AS event_time, count(value) OVER w AS value_count, sum(value) OVER w AS value_sum,
       min(value) OVER w AS value_min, max(value) OVER w AS value_max, avg(value) OVER w AS value_avg
FROM e WINDOW w AS (ORDER BY t RANGE BETWEEN 1799999 PRECEDING AND CURRENT ROW)"""

_ACCEPTED = _COUNTED + """,
m AS (SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS M FROM c),
acc AS (SELECT * FROM m WHERE M IS NULL OR t >= M - 5000)"""

TRAILING_COUNT_STREAM_SQL = _ACCEPTED + """
SELECT seq, trailing_count FROM (
  SELECT seq, t, count(*) OVER (ORDER BY t RANGE BETWEEN 1799999 PRECEDING AND CURRENT ROW) AS trailing_count FROM acc)
WHERE t <= (SELECT max(t) FROM c) - 5001"""

TRAILING_COUNT_BY_USER_STREAM_SQL = _ACCEPTED + """
SELECT seq, user_id, trailing_count FROM (
  SELECT seq, t, user_id, count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 1799999 PRECEDING AND CURRENT ROW)
    AS trailing_count FROM acc WHERE user_id IS NOT NULL)
WHERE t <= (SELECT max(t) FROM c) - 5001"""

LAST_VIEW_BEFORE_CLICK_SQL = f"""
WITH e AS (SELECT DISTINCT seq, user_id, event_type, {_floor_ms("epoch_us(event_time)")} AS t FROM arrivals
           WHERE event_time IS NOT NULL AND user_id IS NOT NULL)
SELECT c.seq, c.user_id, make_timestamp(c.t * 1000) AS event_time, arg_max(v.seq, (v.t, v.seq)) AS view_seq,
       c.t - max(v.t) AS gap_ms
FROM e c LEFT JOIN e v ON v.event_type = 'view' AND v.user_id = c.user_id AND v.t > c.t - 1800000 AND v.t <= c.t
WHERE c.event_type = 'click' GROUP BY c.seq, c.user_id, c.t"""
