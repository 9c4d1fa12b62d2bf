"""Ordered scans give the same results in one block and in many, null keys included."""

from pyspark.sql import functions as F

from watermill.operators.scan import DEFAULT_ROWS_PER_BLOCK, ROWS_PER_BLOCK_CONF, Cuts, Scan, block_column, blocks_for, cut_points, running


def test_null_keys_carry_over_blocks(spark):
    df = spark.range(3000).select(F.col("id").alias("seq"), F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("user"), F.lit(1).alias("one"))
    scans = [Scan("n", "one", "sum"), Scan("latest", "seq", "max", inclusive=False)]
    one, many = (running(df, "seq", scans, ["user"], blocks=blocks) for blocks in (1, 7))
    assert one.exceptAll(many).isEmpty() and many.count() == 3000
    assert many.where("user is null").agg(F.max("n")).first()[0] == 1000


def test_outermost_ranges_are_split_like_the_others(spark):
    df = spark.range(10_000)
    cuts = cut_points(df, "id", blocks=4)
    blocks, n = block_column(df, "id", cuts=Cuts(cuts.points, 5, cuts.low, cuts.high))
    sizes = [row["count"] for row in blocks.groupBy("_block").count().collect()]
    assert n == 20 and len(sizes) == 20 and max(sizes) < 700


def test_a_large_batch_is_no_single_task(spark):
    df = spark.range(1_000_000)
    small = spark.conf.get(ROWS_PER_BLOCK_CONF)
    spark.conf.set(ROWS_PER_BLOCK_CONF, str(DEFAULT_ROWS_PER_BLOCK))
    try:
        blocks, _ = block_column(df, "id", blocks_for(df, 1_000_000))
        sizes = [row["count"] for row in blocks.groupBy("_block").count().collect()]
    finally:
        spark.conf.set(ROWS_PER_BLOCK_CONF, small)
    assert sum(sizes) == 1_000_000 and max(sizes) < 200_000
