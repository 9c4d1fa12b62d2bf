"""Topic jobs: reading, ordering and decoding records, checked against plain SQL; strict jobs fail."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, duck, rows_of
from watermill.plans import topic_jobs as jobs
from watermill.plans import topic_sql as sql

CASES = [
    ("read_topic", jobs.read_topic, sql.READ_TOPIC_SQL),
    ("topic_arrival_order", jobs.topic_arrival_order, sql.TOPIC_ARRIVAL_ORDER_SQL),
    ("decode_events_flagged", jobs.decode_events_flagged, sql.DECODE_EVENTS_FLAGGED_SQL),
    ("decode_error_counts", jobs.decode_error_counts, sql.DECODE_ERROR_COUNTS_SQL),
    ("encode_events", jobs.encode_events, sql.ENCODE_EVENTS_SQL),
    ("canonicalize_messages", jobs.canonicalize_messages, sql.CANONICALIZE_MESSAGES_SQL),
    ("json_lines_roundtrip", jobs.json_lines_roundtrip, sql.JSON_LINES_ROUNDTRIP_SQL),
    ("window_count_job_quarantine", jobs.window_count_job_quarantine, sql.WINDOW_COUNT_JOB_QUARANTINE_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, statement):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), duck(folder), statement)


@pytest.mark.parametrize("job", [jobs.decode_events_strict, partial(jobs.window_count_job, source="messages")])
@pytest.mark.parametrize("action", ["collect", "count"])
def test_strict_jobs_fail_on_invalid_records(spark, sf001, job, action):
    with pytest.raises(PySparkException, match="invalid event record"):
        getattr(job(spark, sf001), action)()


def test_canonical_values_decode_to_the_same_events(spark, odd):
    flagged = jobs.decode_events_flagged(spark, odd).where(F.col("error").isNull())
    canon = jobs.canonicalize_messages(spark, odd)
    from watermill.functions.codec import decode_flagged

    again = decode_flagged(canon, keep=["topic", "partition", "offset"])
    assert again.where(F.col("error").isNotNull()).count() == 0
    assert_same_rows(rows_of(again.drop("error")), rows_of(flagged.drop("error")))
    # Values already in the producer's form come out unchanged.
    plain = r'"[^"\\\x00-\x1f]*"'
    canonical = (r'^\{"event_id":' + plain + ',"user_id":' + plain + ',"event_type":' + plain
                 + r',"event_time":"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?Z"\}$')
    raw = jobs.read_topic(spark, odd).where(F.col("value").rlike(canonical) & ~F.col("value").contains(".000Z"))
    valid = flagged.where(F.col("topic") == "events").select("partition", "offset")
    raw = raw.join(valid, ["partition", "offset"], "left_semi")
    pairs = raw.alias("r").join(canon.where(F.col("topic") == "events").alias("c"), ["partition", "offset"])
    assert raw.count() > 0
    assert pairs.count() == raw.count()
    assert pairs.where(F.col("r.value") != F.col("c.value")).count() == 0


def test_encode_then_strict_decode_is_identity(spark, odd):
    back = jobs.json_lines_roundtrip(spark, odd)
    enc = jobs.encodable_arrivals(spark, odd).select(
        "event_id", "user_id", "event_type", F.timestamp_millis(F.unix_millis("event_time")).alias("event_time"))
    assert_same_rows(rows_of(back), rows_of(enc))


def test_publish_is_idempotent(spark, sf0001, scratch_dir):
    target = f"{scratch_dir}/published"
    first = rows_of(jobs.publish_events(spark, sf0001, target))
    second = rows_of(jobs.publish_events(spark, sf0001, target))
    assert sorted(first) == sorted(second)
    assert len(first) == len({r[0] for r in first})


def test_quarantine_holds_every_invalid_record(spark, odd, scratch_dir):
    qdir = f"{scratch_dir}/quarantine"
    log = jobs.window_count_job_quarantine(spark, odd, quarantine_dir=qdir)
    assert log.count() > 0
    q = spark.read.parquet(qdir)
    flagged = jobs.decode_events_flagged(spark, odd).where((F.col("topic") == "events") & F.col("error").isNotNull())
    assert q.count() == flagged.count()


def test_strict_decode_of_a_clean_topic(spark, scratch_dir):
    import datetime as dt

    # Made-up records of one clean topic, in the canonical form and in valid variants.
    values = [
        '{"event_id":"a1","user_id":"user-1","event_type":"click","event_time":"2026-03-07T10:00:01.234Z"}',
        '{ "event_type": "view", "event_time": "2026-03-07T13:00:02+03:00", "user_id": "user-2", "event_id": "a2" }',
        '{"event_id":"a3","user_id":"ｕｓｅｒ-3","event_type":"VIEW\\t","event_time":1772877603.5}',
        '{"event_id":"a4","user_id":"user-4","event_type":"click","event_time":"2026-03-07T10:00:20Z"}',
    ]
    t = dt.datetime(2026, 3, 7, 10, 0, 0)
    rows = [("clean", 0, i, t + dt.timedelta(seconds=i), f"a{i + 1}", v) for i, v in enumerate(values)]
    rows.append(rows[0])  # exported twice
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, append_time timestamp, "
                                     "msg_key string, value string")
    folder = f"{scratch_dir}/clean-topic"
    df.write.mode("overwrite").parquet(f"{folder}/messages.parquet")
    got = sorted(tuple(r) for r in jobs.decode_events_strict(spark, folder, topic="clean").collect())
    assert got == [
        (0, 0, "a1", "user-1", "click", dt.datetime(2026, 3, 7, 10, 0, 1, 234000)),
        (0, 1, "a2", "user-2", "view", dt.datetime(2026, 3, 7, 10, 0, 2)),
        (0, 2, "a3", "ｕｓｅｒ-3", "VIEW\t", dt.datetime(2026, 3, 7, 10, 0, 3, 500000)),
        (0, 3, "a4", "user-4", "click", dt.datetime(2026, 3, 7, 10, 0, 20)),
    ]
    log = [tuple(r) for r in jobs.window_count_job(spark, folder, topic="clean", source="messages").collect()]
    assert log == [(dt.datetime(2026, 3, 7, 10, 0), dt.datetime(2026, 3, 7, 10, 0, 10), 3, "on_time", 0, 3,
                    "Window[2026-03-07T10:00:00Z - 2026-03-07T10:00:10Z]: count=3")]
