"""Live figures of the topics and views before clicks, against SQL."""

from tests.compare import assert_matches_sql, assert_same_rows, duck, rows_of
from watermill.plans import topic_sql, trailing_jobs, trailing_sql
from watermill.streaming.topic_health import topic_health_job


def test_minutes_match_sql_whatever_the_micro_batches(spark, odd):
    whole = topic_health_job(spark, odd, steps=1)
    assert_matches_sql(whole, duck(odd), topic_sql.TOPIC_HEALTH_SQL)
    assert_same_rows(rows_of(topic_health_job(spark, odd, steps=3)), rows_of(whole))


def test_latest_views_match_sql(spark, odd, sf001):
    for folder in (odd, sf001):
        assert_matches_sql(trailing_jobs.last_view_before_click(spark, folder), duck(folder), trailing_sql.LAST_VIEW_BEFORE_CLICK_SQL)
