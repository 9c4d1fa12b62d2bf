"""Plain SQL statements of the setting backtests, for checking them on small tables."""

from __future__ import annotations

from watermill.plans.topic_sql import _DECODED

_JUDGED = _DECODED + """,
v AS (SELECT topic, partition, "offset", append_time, ms AS t FROM d WHERE error IS NULL),
mm AS (SELECT *, max(t) OVER (PARTITION BY topic ORDER BY append_time, partition, "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS M FROM v),
cfg AS (SELECT config_id, topic, window_seconds * 1000 AS S, coalesce(watermark_seconds, 5) * 1000 AS O,
               coalesce(lateness_seconds, 5) * 1000 AS L FROM job_configs
        WHERE window_seconds > 0 AND coalesce(lateness_seconds, 5) >= 0 AND coalesce(watermark_seconds, 5) >= 0),
s AS (SELECT c.config_id, c.S, c.O, c.L, mm.*, t - (((t % c.S) + c.S) % c.S) AS ws FROM mm JOIN cfg c USING (topic)),
st AS (SELECT *, ws + S AS we,
         CASE WHEN M IS NULL OR M < ws + S + O THEN 'on_time' WHEN M < ws + S + O + L THEN 'late' ELSE 'dropped' END
           AS status FROM s),
tend AS (SELECT topic, max(t) AS tend FROM v GROUP BY topic),
w AS (SELECT config_id, topic, ws, we, any_value(O) AS O,
             count(*) FILTER (WHERE status = 'on_time') AS on_time, count(*) FILTER (WHERE status = 'late') AS late,
             count(*) FILTER (WHERE status = 'dropped') AS dropped
      FROM st GROUP BY config_id, topic, ws, we)"""

BACKTEST_WATERMARK_SETTINGS_SQL = _JUDGED + """
SELECT cfg.config_id, coalesce(sum(on_time + late + dropped), 0)::BIGINT AS events, coalesce(sum(on_time), 0)::BIGINT AS on_time,
       coalesce(sum(late), 0)::BIGINT AS late, coalesce(sum(dropped), 0)::BIGINT AS dropped,
       count(*) FILTER (WHERE late > 0 OR (on_time > 0 AND tend >= we + w.O)) AS windows_fired,
       count(*) FILTER (WHERE on_time > 0 AND tend < we + w.O) AS open_windows
FROM cfg LEFT JOIN (w JOIN tend USING (topic)) ON cfg.config_id = w.config_id GROUP BY cfg.config_id"""

WINDOW_COUNTS_BY_CONFIG_SQL = _JUDGED + """
SELECT config_id, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       on_time + late AS event_count
FROM w JOIN tend USING (topic) WHERE late > 0 OR (on_time > 0 AND tend >= we + O)"""
