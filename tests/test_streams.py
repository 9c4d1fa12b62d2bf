"""Streams: final output equal to the batch result, exactly once across restarts and retries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, duck
from watermill.plans import  trailing_sql
from watermill.streaming import trailing_stream


def _stage_halves(spark, folder, path):
    df = spark.read.parquet(f"{folder}/arrivals.parquet")
    cut = df.approxQuantile("seq", [0.5], 0.0)[0]
    return df.where(F.col("seq") <= cut), df.where(F.col("seq") > cut), path


def test_trailing_streams_match_sql(spark, sf0001):
    con = duck(sf0001)
    assert_matches_sql(trailing_stream.trailing_count_stream(spark, sf0001), con, trailing_sql.TRAILING_COUNT_STREAM_SQL)
    assert_matches_sql(trailing_stream.trailing_count_by_user_stream(spark, sf0001), con,
                       trailing_sql.TRAILING_COUNT_BY_USER_STREAM_SQL)


def test_trailing_streams_restart(spark, sf0001, scratch_dir):
    from watermill.plans import trailing_sql

    work = f"{scratch_dir}/trailing-restart"
    source = f"{work}/incoming"
    first, second, _ = _stage_halves(spark, sf0001, source)
    first.coalesce(1).write.mode("append").parquet(source)
    trailing_stream.trailing_count_stream(spark, sf0001, work=f"{work}/all", source=source)
    trailing_stream.trailing_count_by_user_stream(spark, sf0001, work=f"{work}/user", source=source)
    second.coalesce(1).write.mode("append").parquet(source)
    con = duck(sf0001)
    assert_matches_sql(trailing_stream.trailing_count_stream(spark, sf0001, work=f"{work}/all", source=source), con,
                       trailing_sql.TRAILING_COUNT_STREAM_SQL)
    assert_matches_sql(trailing_stream.trailing_count_by_user_stream(spark, sf0001, work=f"{work}/user", source=source),
                       con, trailing_sql.TRAILING_COUNT_BY_USER_STREAM_SQL)
