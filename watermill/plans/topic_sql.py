"""Plain SQL statements of the topic jobs, for checking them on small tables.

The decoding rules are restated with SQL's own JSON functions, independently of the
VARIANT-based decoder, so the two can be compared record by record.
"""

from __future__ import annotations

_RECORDS = """
WITH m AS (SELECT topic, partition, "offset", any_value(append_time) AS append_time, any_value(msg_key) AS msg_key,
                  any_value(value) AS value
           FROM messages GROUP BY topic, partition, "offset")"""

_DECODED = _RECORDS + r""",
j AS (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN value::JSON END AS js FROM m),
k AS (SELECT *, json_type(js) AS jt, CASE WHEN json_type(js) = 'OBJECT' THEN json_keys(js) END AS ks,
             json_type(js, '$.event_time') AS tt, js->>'$.event_time' AS tx FROM j),
t AS (SELECT *,
        CASE WHEN tt = 'VARCHAR' AND regexp_full_match(tx,
                  '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
             THEN epoch_us(try_cast(regexp_replace(tx, '(\.[0-9]{3})[0-9]*', '\1') AS TIMESTAMPTZ)) // 1000
             WHEN tt IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN CAST(floor(try_cast(tx AS DECIMAL(38, 9)) * 1000) AS BIGINT) END AS ms FROM k),
d AS (SELECT *,
        CASE WHEN value IS NULL THEN 'null_value'
             WHEN trim(value, E' \t\n\r') = '' THEN 'empty'
             WHEN js IS NULL THEN 'bad_json'
             WHEN jt <> 'OBJECT' THEN 'not_object'
             WHEN NOT list_has_all(ks, ['event_id', 'user_id', 'event_type', 'event_time']) THEN 'missing_field'
             WHEN json_type(js, '$.event_id') <> 'VARCHAR' OR json_type(js, '$.user_id') <> 'VARCHAR'
                  OR json_type(js, '$.event_type') <> 'VARCHAR' OR tt = 'NULL' THEN 'null_field'
             WHEN len(ks) <> 4 THEN 'extra_field'
             WHEN ms IS NULL THEN 'bad_time' END AS error
      FROM t)"""

READ_TOPIC_SQL = _RECORDS + """
SELECT partition, "offset", value FROM m WHERE topic = 'events'"""

TOPIC_ARRIVAL_ORDER_SQL = _RECORDS + """
SELECT partition, "offset", row_number() OVER (ORDER BY append_time, partition, "offset") - 1 AS arrival
FROM m WHERE topic = 'events'"""

DECODE_EVENTS_FLAGGED_SQL = _DECODED + """
SELECT topic, partition, "offset",
       CASE WHEN error IS NULL THEN js->>'$.event_id' END AS event_id,
       CASE WHEN error IS NULL THEN js->>'$.user_id' END AS user_id,
       CASE WHEN error IS NULL THEN js->>'$.event_type' END AS event_type,
       CASE WHEN error IS NULL THEN make_timestamp(ms * 1000) END AS event_time, error
FROM d"""

DECODE_ERROR_COUNTS_SQL = _DECODED + """
SELECT topic, error, count(*) AS records, count(*) / any_value(n) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY topic) AS n FROM d) WHERE error IS NOT NULL GROUP BY topic, error"""


def _json_text(col: str) -> str:
    """SQL for a JSON string literal of ``col``: quote, backslash and control characters escaped."""
    named = {8: "\\b", 9: "\\t", 10: "\\n", 12: "\\f", 13: "\\r"}
    expr = f"replace(replace({col}, '\\', '\\\\'), '\"', '\\\"')"
    for code in range(32):
        esc = named.get(code, f"\\u{code:04X}")
        expr = f"replace({expr}, chr({code}), '{esc}')"
    return f"'\"' || {expr} || '\"'"


def _iso(us: str) -> str:
    """UTC ISO-8601 text of a microsecond count: no fraction when zero, else 3 or 6 digits."""
    frac = f"((({us}) % 1000000) + 1000000) % 1000000"
    base = f"strftime(make_timestamp({us}), '%Y-%m-%dT%H:%M:%S')"
    return (f"{base} || CASE WHEN {frac} = 0 THEN '' WHEN {frac} % 1000 = 0 THEN '.' || lpad(CAST({frac} // 1000 AS VARCHAR), 3, '0') "
            f"ELSE '.' || lpad(CAST({frac} AS VARCHAR), 6, '0') END || 'Z'")


def _encoded(event_id: str, user_id: str, event_type: str, us: str) -> str:
    return (f"'{{\"event_id\":' || {_json_text(event_id)} || ',\"user_id\":' || {_json_text(user_id)} || "
            f"',\"event_type\":' || {_json_text(event_type)} || ',\"event_time\":\"' || {_iso(us)} || '\"}}'")


ENCODE_EVENTS_SQL = f"""
WITH a AS (SELECT seq, any_value(event_id) AS event_id, any_value(user_id) AS user_id, any_value(event_type) AS event_type,
                  any_value(event_time) AS event_time FROM arrivals GROUP BY seq)
SELECT seq, event_id AS msg_key, {_encoded("event_id", "user_id", "event_type", "epoch_us(event_time)")} AS value
FROM a WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL"""

CANONICALIZE_MESSAGES_SQL = _DECODED + f"""
SELECT topic, partition, "offset", msg_key,
       {_encoded("(js->>'$.event_id')", "(js->>'$.user_id')", "(js->>'$.event_type')", "ms * 1000")} AS value
FROM d WHERE error IS NULL"""

_WINDOW_JOB = _DECODED + """,
v AS (SELECT partition, "offset", ms AS t, row_number() OVER (ORDER BY append_time, partition, "offset") AS seq
      FROM d WHERE topic = 'events' AND error IS NULL),
s AS (SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS M,
             t - (((t % 10000) + 10000) % 10000) AS ws FROM v),
st AS (SELECT *, ws + 10000 AS we,
         CASE WHEN M IS NULL OR M < ws + 15000 THEN 'on_time' WHEN M < ws + 20000 THEN 'late' ELSE 'dropped' END AS status
       FROM s),
w AS (SELECT ws, we, count(*) FILTER (WHERE status = 'on_time') AS on_time FROM st GROUP BY ws, we),
closing AS (SELECT w.ws, w.we, w.on_time, (SELECT min(seq) FROM v WHERE v.t >= w.we + 5000) AS fired_seq
            FROM w WHERE on_time > 0),
f AS (SELECT ws, we, on_time AS event_count, 'on_time' AS firing, fired_seq FROM closing WHERE fired_seq IS NOT NULL
      UNION ALL
      SELECT st.ws, st.we, coalesce(w.on_time, 0) + row_number() OVER (PARTITION BY st.ws ORDER BY st.seq), 'late', st.seq
      FROM st JOIN w ON st.ws = w.ws WHERE st.status = 'late')"""

_ISO_MS = "strftime(make_timestamp({x} * 1000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN {x} % 1000 = 0 THEN '' ELSE '.' || lpad(CAST((({x} % 1000) + 1000) % 1000 AS VARCHAR), 3, '0') END || 'Z'"

WINDOW_COUNT_JOB_QUARANTINE_SQL = _WINDOW_JOB + f"""
SELECT make_timestamp(f.ws * 1000) AS window_start, make_timestamp(f.we * 1000) AS window_end, f.event_count, f.firing,
       v.partition AS cause_partition, v."offset" AS cause_offset,
       'Window[' || {_ISO_MS.format(x="f.ws")} || ' - ' || {_ISO_MS.format(x="f.we")} || ']: count=' || CAST(f.event_count AS VARCHAR) AS line
FROM f JOIN v ON v.seq = f.fired_seq"""

JSON_LINES_ROUNDTRIP_SQL = """
WITH a AS (SELECT seq, any_value(event_id) AS event_id, any_value(user_id) AS user_id, any_value(event_type) AS event_type,
                  any_value(event_time) AS event_time FROM arrivals GROUP BY seq)
SELECT event_id, user_id, event_type,
       make_timestamp(((epoch_us(event_time) - (((epoch_us(event_time) % 1000) + 1000) % 1000)) // 1000) * 1000) AS event_time
FROM a WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL"""

MIRROR_TOPIC_TO_FILES_SQL = _RECORDS + """
SELECT value FROM m WHERE topic = 'events' AND value IS NOT NULL"""

STREAM_DECODE_TO_TABLE_SQL = """
SELECT topic, partition, "offset", event_id, user_id, event_type, event_time
FROM (""" + DECODE_EVENTS_FLAGGED_SQL + """) WHERE error IS NULL"""

# Restates the frames as a join of every arrival with the ones before it.
LAST_30_MINUTES_SQL = _DECODED.replace("FROM messages", "FROM clean_messages") + """,
a AS (SELECT partition, "offset", ms AS t, epoch_us(append_time) // 1000 - ms AS delay,
             row_number() OVER (ORDER BY append_time, partition, "offset") AS seq
      FROM d WHERE topic = 'events'),
n AS (SELECT *, max(t) OVER (ORDER BY seq) AS newest FROM a)
SELECT n.partition, n."offset", make_timestamp(n.t * 1000) AS event_time, count(*) AS event_count,
       min(m.delay) AS min_delay_ms, max(m.delay) AS max_delay_ms, avg(m.delay) AS avg_delay_ms
FROM n JOIN a m ON m.seq <= n.seq AND m.t > n.newest - 1800000 AND m.t <= n.newest
GROUP BY n.partition, n."offset", n.t"""

TOPIC_HEALTH_SQL = _DECODED + """,
m2 AS (SELECT *, max(CASE WHEN error IS NULL THEN ms END) OVER (
                PARTITION BY topic ORDER BY append_time, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS M,
              ms - (((ms % 10000) + 10000) % 10000) + 10000 AS we FROM d)
SELECT topic, date_trunc('minute', append_time) AS minute_start, count(*) AS records, count(error) AS invalid,
       count(*) FILTER (WHERE error IS NULL AND (M IS NULL OR M < we + 5000)) AS on_time,
       count(*) FILTER (WHERE error IS NULL AND M >= we + 5000 AND M < we + 10000) AS late,
       count(*) FILTER (WHERE error IS NULL AND M >= we + 10000) AS dropped,
       max(M - ms) FILTER (WHERE error IS NULL) AS max_lag_ms
FROM m2 GROUP BY ALL"""

# The delivery delay of every valid record, from which trailing quantiles are checked.
RECORD_DELAYS_SQL = _DECODED + """
SELECT partition, "offset", ms AS t, epoch_us(append_time) // 1000 - ms AS delay
FROM d WHERE topic = 'events' AND error IS NULL"""

EVENT_HISTORY_SQL = _DECODED + """,
e AS (SELECT *, js->>'$.event_id' AS event_id, row_number() OVER (PARTITION BY js->>'$.event_id' ORDER BY append_time, partition, "offset") AS n
      FROM d WHERE topic = 'events' AND error IS NULL)
SELECT event_id, max(js->>'$.user_id') FILTER (WHERE n = 1) AS user_id, max(js->>'$.event_type') FILTER (WHERE n = 1) AS event_type,
       make_timestamp(max(ms) FILTER (WHERE n = 1) * 1000) AS event_time, count(*) AS deliveries,
       min(append_time) AS first_append, max(append_time) AS last_append
FROM e GROUP BY event_id"""

# Restates both repairs: other keys are left out, and a time without a zone is read as UTC.
REPAIR_QUARANTINE_SQL = _DECODED + rf""",
r AS (SELECT *, CASE WHEN error IN ('extra_field', 'bad_time') THEN coalesce(ms, CASE
               WHEN tt = 'VARCHAR' AND regexp_full_match(tx, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,9}})?')
               THEN epoch_us(try_cast(regexp_replace(tx, '(\.[0-9]{{3}})[0-9]*', '\1') || 'Z' AS TIMESTAMPTZ)) // 1000 END) END AS mended
      FROM d WHERE error IS NOT NULL)
SELECT topic, partition, "offset", error, mended IS NOT NULL AS repaired, CASE WHEN mended IS NOT NULL THEN js->>'$.event_id' END AS msg_key,
       CASE WHEN mended IS NOT NULL THEN {_encoded("(js->>'$.event_id')", "(js->>'$.user_id')", "(js->>'$.event_type')", "mended * 1000")} END AS value
FROM r"""
