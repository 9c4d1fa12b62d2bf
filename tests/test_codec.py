"""The event JSON codec: decoding rules, error reasons, encoding and the round trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from watermill.functions.codec import decode_flagged, encode_events
from watermill.plans.arrival_jobs import summary_line

BASE = '"event_id":"e1","user_id":"user-0","event_type":"click"'
T1 = dt.datetime(2024, 1, 1, 0, 0, 1)


def decode(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    return decode_flagged(df, keep=["value"]).collect()


def test_valid_time_forms(spark):
    forms = {
        '"2024-01-01T00:00:01Z"': T1,
        '"2024-01-01T03:00:01+03:00"': T1,
        '1704067201': T1,
        '1704067201.5': T1 + dt.timedelta(milliseconds=500),
        '"2024-01-01T00:00:01.123456789Z"': T1 + dt.timedelta(milliseconds=123),
        '"2024-01-01T00:00:01.200Z"': T1 + dt.timedelta(milliseconds=200),
    }
    rows = decode(spark, ["{" + BASE + ',"event_time":' + t + "}" for t in forms])
    for r, want in zip(rows, forms.values()):
        assert r.error is None, r
        assert r.event_time == want, r
        assert (r.event_id, r.user_id, r.event_type) == ("e1", "user-0", "click")


def test_error_reasons(spark):
    cases = {
        None: "null_value",
        "": "empty",
        "   ": "empty",
        "{": "bad_json",
        '{"event_id":"e1"': "bad_json",
        '"text"': "not_object",
        "42": "not_object",
        "[1,2]": "not_object",
        '{"event_id":"e1","user_id":"u","event_type":"click"}': "missing_field",
        '{"event_id":"e1","user_id":null,"event_type":"click","event_time":1}': "null_field",
        "{" + BASE + ',"event_time":null}': "null_field",
        "{" + BASE + ',"event_time":"2024-01-01T00:00:01Z","source":"web"}': "extra_field",
        "{" + BASE + ',"event_time":"2024-01-01T00:00:01"}': "bad_time",
        "{" + BASE + ',"event_time":"nope"}': "bad_time",
        "{" + BASE + ',"event_time":"2026-13-45T99:00:00Z"}': "bad_time",
        "{" + BASE + ',"event_time":true}': "bad_time",
    }
    rows = decode(spark, list(cases))
    for r, want in zip(rows, cases.values()):
        assert r.error == want, r
        assert r.event_id is None and r.event_time is None


def test_text_kept_exactly(spark):
    # Made-up odd text: tabs, leading spaces, full-width letters and escapes must survive as sent.
    value = '{"event_id":"e\\"1","user_id":" ｕｓｅｒ-5\\t","event_type":"VIEW\\n","event_time":"2024-01-01T00:00:01Z"}'
    (r,) = decode(spark, [value])
    assert (r.event_id, r.user_id, r.event_type) == ('e"1', " ｕｓｅｒ-5\t", "VIEW\n")


def test_encode_format_and_round_trip(spark):
    # Made-up events with characters that need escaping.
    rows = [("e1", "user-0", "click", "2024-01-01 00:00:01"), ("e2", "us\u0001er", "vi\"ew\\", "2024-01-01 00:00:01.2"),
            ("e3", "é", "x", "2024-01-01 00:00:01.000123"), ("e4", "u", "v", "1969-12-31 23:59:59.999")]
    df = spark.createDataFrame(rows, "event_id string, user_id string, event_type string, event_time string")
    df = df.withColumn("event_time", F.col("event_time").cast("timestamp"))
    enc = encode_events(df).collect()
    assert enc[0].value == '{"event_id":"e1","user_id":"user-0","event_type":"click","event_time":"2024-01-01T00:00:01Z"}'
    assert enc[1].value == ('{"event_id":"e2","user_id":"us\\u0001er","event_type":"vi\\"ew\\\\",'
                            '"event_time":"2024-01-01T00:00:01.200Z"}')
    assert enc[2].value.endswith('"event_time":"2024-01-01T00:00:01.000123Z"}') and '"é"' in enc[2].value
    assert enc[3].value.endswith('"event_time":"1969-12-31T23:59:59.999Z"}')
    back = decode(spark, [r.value for r in enc])
    assert [(r.event_id, r.user_id, r.event_type) for r in back] == [r[:3] for r in rows]
    assert all(r.error is None for r in back)
    assert back[2].event_time == dt.datetime(2024, 1, 1, 0, 0, 1)


def test_summary_line(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 5, 24, 18, 34, 10), dt.datetime(2026, 5, 24, 18, 34, 20), 12),
                                (dt.datetime(2026, 5, 24, 18, 34, 10, 500000), dt.datetime(2026, 5, 24, 18, 34, 20), 3)],
                               "window_start timestamp, window_end timestamp, event_count bigint")
    lines = [r.line for r in df.select(summary_line().alias("line")).collect()]
    assert lines == ["Window[2026-05-24T18:34:10Z - 2026-05-24T18:34:20Z]: count=12",
                     "Window[2026-05-24T18:34:10.500Z - 2026-05-24T18:34:20Z]: count=3"]


def test_nothing_may_follow_the_object(spark):
    from watermill.functions.codec import decode_flagged

    event = '{"event_id":"a","user_id":"u","event_type":"click","event_time":"2026-03-07T10:00:01Z"}'
    # Made up for the test: damaged records and white space of other kinds.
    cases = {event: None, f" {event}\n": None, f"{event} garbage": "bad_json", event * 2: "bad_json", event + "}": "bad_json",
             f"{event},{event}": "bad_json", f"{event}],[{event}": "bad_json", f'{event},"w":{event}': "bad_json",
             event.replace("01Z", "01Z\\n"): "bad_time", "\v　": "empty"}
    df = spark.createDataFrame([(value,) for value in cases], "value string")
    assert {row.value: row.error for row in decode_flagged(df, "value", ["value"]).collect()} == cases


def test_a_filter_on_the_result_parses_no_record_again(spark):
    decoded = decode_flagged(spark.createDataFrame([("{}",)], "value string"))

    def parses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")

    assert parses(decoded.where("error is null")) == parses(decoded) > 0
