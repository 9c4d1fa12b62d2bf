"""Plain SQL statements of what the ``arrival_jobs`` compute, for checking them on small tables.

They run on one machine over views named like the tables (``arrivals``) and use unpartitioned
window functions, so they are a statement of the rules, not a way to run them at scale.
Times are floored to the millisecond with exact integer arithmetic (also before 1970).
"""

from __future__ import annotations


def _floor_ms(us: str) -> str:
    return f"(({us}) - ((({us}) % 1000) + 1000) % 1000) // 1000"


def _statuses(size_ms: int = 10_000, delay_ms: int = 5_000, lateness_ms: int = 5_000) -> str:
    """CTEs ``c`` (counted arrivals with ``t``), ``s`` (with ``M``, ``ws``, ``we``, ``status``)."""
    t = _floor_ms("epoch_us(event_time)")
    return f"""
WITH a AS (
  SELECT seq, any_value(event_id) AS event_id, any_value(user_id) AS user_id, any_value(event_time) AS event_time
  FROM arrivals GROUP BY seq),
c AS (SELECT seq, event_id, user_id, {t} AS t FROM a WHERE event_time IS NOT NULL),
m AS (SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS M,
             t - (((t % {size_ms}) + {size_ms}) % {size_ms}) AS ws FROM c),
s AS (SELECT *, ws + {size_ms} AS we,
        CASE WHEN M IS NULL OR M < ws + {size_ms + delay_ms} THEN 'on_time'
             WHEN M < ws + {size_ms + delay_ms + lateness_ms} THEN 'late' ELSE 'dropped' END AS status
      FROM m)"""


def _ts(ms: str) -> str:
    return f"make_timestamp(({ms}) * 1000)"


EVENT_TIME_MILLIS_SQL = f"""
WITH a AS (SELECT seq, any_value(event_time) AS event_time FROM arrivals GROUP BY seq)
SELECT seq, {_floor_ms("epoch_us(event_time)")} AS event_ms, {_ts(_floor_ms("epoch_us(event_time)"))} AS event_time_ms
FROM a"""

ASSIGN_WINDOWS_SQL = _statuses() + f"""
SELECT seq, {_ts("ws")} AS window_start, {_ts("we")} AS window_end FROM s"""

TUMBLING_COUNTS_SQL = _statuses() + f"""
SELECT {_ts("ws")} AS window_start, {_ts("we")} AS window_end, count(*) AS event_count FROM s GROUP BY ws, we"""

WATERMARKS_SQL = _statuses() + f"""
SELECT seq, {_ts("M")} AS max_before, {_ts("M - 5001")} AS watermark FROM s"""

LATENESS_STATUS_SQL = _statuses() + f"""
SELECT seq, {_ts("ws")} AS window_start, {_ts("we")} AS window_end, status FROM s"""

_TALLIES = """,
w AS (SELECT ws, we, count(*) FILTER (WHERE status = 'on_time') AS on_time,
             count(*) FILTER (WHERE status = 'late') AS late FROM s GROUP BY ws, we),
closing AS (SELECT w.ws, w.we, w.on_time,
              (SELECT min(seq) FROM c WHERE c.t >= w.we + 5000) AS fired_seq FROM w WHERE on_time > 0)"""

ON_TIME_FIRINGS_SQL = _statuses() + _TALLIES + f"""
SELECT {_ts("ws")} AS window_start, {_ts("we")} AS window_end, on_time AS event_count, fired_seq
FROM closing WHERE fired_seq IS NOT NULL"""

WINDOW_FIRINGS_SQL = _statuses() + _TALLIES + f""",
late AS (SELECT s.ws, s.we, coalesce(w.on_time, 0) + row_number() OVER (PARTITION BY s.ws ORDER BY s.seq) AS event_count,
                s.seq AS fired_seq
         FROM s JOIN w ON s.ws = w.ws WHERE s.status = 'late')
SELECT {_ts("ws")} AS window_start, {_ts("we")} AS window_end, on_time AS event_count, 'on_time' AS firing, fired_seq
FROM closing WHERE fired_seq IS NOT NULL
UNION ALL
SELECT {_ts("ws")}, {_ts("we")}, event_count, 'late', fired_seq FROM late"""

WINDOW_FIRINGS_BY_USER_SQL = _statuses() + f""",
u AS (SELECT user_id, ws, we, count(*) FILTER (WHERE status = 'on_time') AS on_time
      FROM s WHERE user_id IS NOT NULL GROUP BY user_id, ws, we),
ends AS (SELECT we, (SELECT min(seq) FROM c WHERE c.t >= w.we + 5000) AS fired_seq FROM (SELECT DISTINCT we FROM u) w)
SELECT user_id, {_ts("ws")} AS window_start, {_ts("u.we")} AS window_end, on_time AS event_count, 'on_time' AS firing, fired_seq
FROM u JOIN ends ON u.we = ends.we WHERE on_time > 0 AND fired_seq IS NOT NULL
UNION ALL
SELECT s.user_id, {_ts("s.ws")}, {_ts("s.we")},
       u.on_time + row_number() OVER (PARTITION BY s.user_id, s.ws ORDER BY s.seq), 'late', s.seq
FROM s JOIN u ON s.user_id = u.user_id AND s.ws = u.ws WHERE s.status = 'late'"""

RECONCILE_WINDOW_COUNTS_SQL = _statuses() + f""",
r AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY seq) > 1 AS again FROM s),
w AS (SELECT ws, we, count(*) FILTER (WHERE status = 'on_time') AS on_time, count(*) FILTER (WHERE status = 'late') AS late,
             count(*) FILTER (WHERE status = 'dropped') AS dropped, count(*) FILTER (WHERE again) AS redelivered,
             count(*) FILTER (WHERE NOT again) AS corrected_count FROM r GROUP BY ws, we)
SELECT {_ts("ws")} AS window_start, {_ts("we")} AS window_end,
       CASE WHEN late > 0 OR (on_time > 0 AND (SELECT max(t) FROM c) >= we + 5000) THEN on_time + late END AS reported_count,
       dropped, redelivered, corrected_count FROM w"""

FINAL_COUNTS_SQL = _statuses() + _TALLIES + f"""
SELECT {_ts("ws")} AS window_start, {_ts("we")} AS window_end, on_time + late AS event_count FROM w
WHERE late > 0 OR (on_time > 0 AND (SELECT max(t) FROM c) >= we + 5000)"""

FINAL_COUNTS_FLUSHED_SQL = _statuses() + _TALLIES + f"""
SELECT {_ts("ws")} AS window_start, {_ts("we")} AS window_end, on_time + late AS event_count FROM w
WHERE on_time + late > 0"""

DROPPED_EVENTS_SQL = _statuses() + f"""
SELECT seq, event_id, {_ts("ws")} AS window_start, {_ts("we")} AS window_end, M - (we + 10000) AS past_ms
FROM s WHERE status = 'dropped'"""

LATE_CORRECTIONS_SQL = _statuses() + _TALLIES + f"""
SELECT {_ts("ws")} AS window_start, {_ts("we")} AS window_end,
       CASE WHEN on_time > 0 THEN on_time ELSE 1 END AS first_count, on_time + late AS final_count, late AS corrections
FROM w WHERE late > 0"""

_ISO = "strftime({x}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN {ms} % 1000 = 0 THEN '' ELSE '.' || lpad(CAST(({ms} % 1000 + 1000) % 1000 AS VARCHAR), 3, '0') END || 'Z'"

WINDOW_SUMMARIES_SQL = _statuses() + _TALLIES + f"""
SELECT {_ts("ws")} AS window_start,
       'Window[' || {_ISO.format(x=_ts("ws"), ms="ws")} || ' - ' || {_ISO.format(x=_ts("we"), ms="we")}
       || ']: count=' || CAST(on_time + late AS VARCHAR) AS line
FROM w WHERE late > 0 OR (on_time > 0 AND (SELECT max(t) FROM c) >= we + 5000)"""

FIRING_DELAY_SQL = _statuses() + _TALLIES + f"""
SELECT {_ts("closing.ws")} AS window_start, {_ts("closing.we")} AS window_end, closing.fired_seq,
       c.t - closing.we AS delay_ms
FROM closing JOIN c ON c.seq = closing.fired_seq"""

LATENESS_BY_HOUR_SQL = _statuses() + f"""
SELECT {_ts("t - (((t % 3600000) + 3600000) % 3600000)")} AS hour_start, count(*) AS events,
       count(*) FILTER (WHERE status = 'on_time') AS on_time, count(*) FILTER (WHERE status = 'late') AS late,
       count(*) FILTER (WHERE status = 'dropped') AS dropped,
       count(*) FILTER (WHERE status = 'dropped') / count(*) AS dropped_share
FROM s GROUP BY 1"""

LATENESS_PROFILE_SQL = _statuses() + """,
b AS (SELECT CASE WHEN M IS NULL THEN 'first' WHEN M - t <= 0 THEN 'le_0' WHEN M - t <= 1000 THEN 'to_1s'
                  WHEN M - t <= 5000 THEN 'to_5s' WHEN M - t <= 10000 THEN 'to_10s' WHEN M - t <= 60000 THEN 'to_1m'
                  WHEN M - t <= 600000 THEN 'to_10m' WHEN M - t <= 3600000 THEN 'to_1h' ELSE 'over_1h' END AS bucket
      FROM s),
names AS (SELECT unnest(['first', 'le_0', 'to_1s', 'to_5s', 'to_10s', 'to_1m', 'to_10m', 'to_1h', 'over_1h']) AS bucket)
SELECT names.bucket, count(b.bucket) AS arrivals, count(b.bucket) / (SELECT count(*) FROM b) AS share
FROM names LEFT JOIN b ON names.bucket = b.bucket GROUP BY names.bucket"""

TUNE_WATERMARK_DELAY_SQL = _statuses(10_000, 0, 5_000) + """,
d AS (SELECT range AS o FROM range(0, 3601)),
r AS (SELECT o, (SELECT count(*) FROM s WHERE s.M IS NOT NULL AND s.M >= s.we + o * 1000 + 5000) / (SELECT count(*) FROM s) AS share
      FROM d)
SELECT min(o)::BIGINT AS delay_seconds, arg_min(share, o)::DOUBLE AS dropped_share FROM r WHERE share <= 0.01"""

MERGE_FIRINGS_INTO_TABLE_SQL = _statuses() + _TALLIES + f""",
late AS (SELECT s.ws, s.we, coalesce(w.on_time, 0) + row_number() OVER (PARTITION BY s.ws ORDER BY s.seq) AS event_count,
                s.seq AS fired_seq
         FROM s JOIN w ON s.ws = w.ws WHERE s.status = 'late'),
f AS (SELECT ws, we, on_time AS event_count, fired_seq FROM closing WHERE fired_seq IS NOT NULL
      UNION ALL SELECT ws, we, event_count, fired_seq FROM late)
SELECT {_ts("ws")} AS window_start, {_ts("any_value(we)")} AS window_end, arg_max(event_count, fired_seq) AS event_count,
       max(fired_seq) AS last_fired_seq
FROM f GROUP BY ws"""

STREAM_FINAL_COUNTS_SQL = _statuses() + _TALLIES + f"""
SELECT {_ts("ws")} AS window_start, {_ts("we")} AS window_end, on_time + late AS event_count FROM w
WHERE on_time + late > 0 AND (SELECT max(t) FROM c) >= we + 10000"""
