"""A results table keyed by window start that always holds each window's latest count.

Without a table format that supports MERGE, an upsert is written as a new version of the
table: the stored rows are full-outer-joined with the incoming firings (one latest firing
per window) and the row with the larger ``last_fired_seq`` wins, so re-applying firings, or
applying an older firing, changes nothing.  Versions are folders ``version=<n>``; readers
take the highest.  A failed merge leaves no new version behind, so it can simply be retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = "window_start"
COLUMNS = ("window_start", "window_end", "event_count", "last_fired_seq")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, path: str) -> list[int]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version="):
            done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(done):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest version of the table, or None when nothing was merged yet."""
    vs = versions(spark, path)
    if not vs:
        return None
    return spark.read.parquet(f"{path}/version={vs[-1]}").select(*COLUMNS)


def merge_firings(firings: DataFrame, path: str) -> DataFrame:
    """Upsert ``firings`` (``window_start, window_end, event_count, fired_seq``) into the table at ``path``.

    Firings of one window are applied in ``fired_seq`` order, so only the latest matters.
    Returns the new version of the table.
    """
    spark = firings.sparkSession
    latest = firings.groupBy(KEY).agg(
        F.max_by(F.struct("window_end", "event_count", "fired_seq"), "fired_seq").alias("_f")
    ).select(KEY, F.col("_f.window_end").alias("window_end"), F.col("_f.event_count").alias("event_count"),
             F.col("_f.fired_seq").alias("last_fired_seq"))
    stored = read_table(spark, path)
    if stored is None:
        merged = latest
    else:
        s, n = stored.alias("s"), latest.alias("n")
        take_new = F.col("s.last_fired_seq").isNull() | (
            F.col("n.last_fired_seq").isNotNull() & (F.col("n.last_fired_seq") > F.col("s.last_fired_seq")))
        merged = s.join(n, KEY, "full_outer").select(
            KEY, *[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in COLUMNS[1:]])
    vs = versions(spark, path)
    nxt = (vs[-1] + 1) if vs else 0
    merged.select(*COLUMNS).write.mode("overwrite").parquet(f"{path}/version={nxt}")
    return read_table(spark, path)
