"""Event history, repaired records and the report of job runs, against SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, duck, rows_of
from watermill.plans import log_sql, topic_sql
from watermill.plans.log_jobs import job_run_report
from watermill.plans.repair_jobs import repair_quarantine_job, repair_records
from watermill.settings import new_run_dir
from watermill.streaming.event_history import event_history_job, live_parts, read_quarantine


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_reports_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job_run_report(spark, folder), duck(folder), log_sql.JOB_RUN_REPORT_SQL)


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_repairs_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(repair_quarantine_job(spark, folder), duck(folder), topic_sql.REPAIR_QUARANTINE_SQL)


def test_second_run_publishes_nothing_again(spark, odd):
    work = new_run_dir(spark, "repair-test")
    rows = repair_quarantine_job(spark, odd, work)
    repaired = rows.where("repaired").count()
    assert 0 < repaired < rows.count()
    repair_quarantine_job(spark, odd, work)
    assert spark.read.parquet(f"{work}/topics").count() == repaired
    assert spark.read.parquet(f"{work}/out/quarantine").count() == rows.count() - repaired


def test_only_complete_events_are_mended(spark):
    # Made-up records with one or two faults.
    event = '{"event_id":"é \\"1\\"","user_id":" u","event_type":"click","event_time":%s%s}'
    cases = [
        ("extra_field", event % ('"2026-03-07T00:00:00.1239Z"', ',"more":{"a":1}'), "00.123Z"),
        ("bad_time", event % ('"2026-03-07T00:00:00"', ""), "00Z"),
        ("extra_field", event % ('"2026-03-07T00:00:00.5"', ',"x":null'), "00.500Z"),
        ("extra_field", event % ("1772841600.25", ',"x":1'), "00.250Z"),
        ("bad_time", event % ('"2026-02-30T00:00:00"', ""), None),
        ("bad_time", event % ("true", ""), None),
        ("bad_json", "{", None),
        ("null_value", None, None),
    ]
    rows = spark.createDataFrame([("t", 0, i, value, error) for i, (error, value, _) in enumerate(cases)],
                                 "topic string, partition int, offset bigint, value string, error string")
    found = {row.offset: row for row in repair_records(rows).collect()}
    for i, (error, _, seconds) in enumerate(cases):
        wanted = seconds and event % (f'"2026-03-07T00:00:{seconds}"', "")
        assert (found[i].error, found[i].repaired, found[i].mended) == (error, seconds is not None, wanted)
        assert found[i].msg_key == (seconds and 'é "1"')


def test_history_is_the_same_for_any_micro_batches(spark, odd):
    work = new_run_dir(spark, "history-test")
    many = event_history_job(spark, odd, work=work, steps=5)
    assert_matches_sql(many, duck(odd), topic_sql.EVENT_HISTORY_SQL)
    assert_same_rows(rows_of(event_history_job(spark, odd, steps=1)), rows_of(many))
    # A restart finds nothing new and changes nothing.
    assert_same_rows(rows_of(event_history_job(spark, odd, work=work, steps=5)), rows_of(many))
    invalid = duck(odd).execute(f"SELECT count(*) FROM ({topic_sql.DECODE_EVENTS_FLAGGED_SQL}) WHERE topic = 'events' AND error IS NOT NULL")
    assert read_quarantine(spark, work).count() == invalid.fetchone()[0]


def test_live_parts_hold_every_micro_batch_once():
    for batches in range(70):
        held = [n for part in live_parts(batches) for n in range(part + 1 - ((part + 1) & -(part + 1)), part + 1)]
        assert sorted(held) == list(range(batches))
