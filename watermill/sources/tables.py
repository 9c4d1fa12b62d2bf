"""Reading the landed tables.

Every table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers select only the
columns a job needs so that the scan reads no other column, and they remove rows that were
landed twice (whole copies) with the table's natural key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watermill.settings import use_utc

ARRIVAL_COLUMNS = ("event_id", "user_id", "event_type", "event_time", "seq")
MESSAGE_COLUMNS = ("topic", "partition", "offset", "append_time", "msg_key", "value")
MESSAGE_KEY = ("topic", "partition", "offset")


def table(spark: SparkSession, folder: str, name: str, columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``, restricted to ``columns`` when given."""
    use_utc(spark)
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def arrivals(spark: SparkSession, folder: str, columns: tuple[str, ...] | list[str] = ARRIVAL_COLUMNS) -> DataFrame:
    """Landed events in arrival order; ``seq`` is the arrival key. Copies are not removed here."""
    return table(spark, folder, "arrivals", columns)


def unique_arrivals(df: DataFrame) -> DataFrame:
    """Keep one row per ``seq``: rows that share a ``seq`` are copies of one landed row.

    Copies agree in every column, so a distinct over the columns read removes them; Spark
    runs it as a hash aggregate on the whole row (a key-only de-duplication would carry the
    other columns through a sort-based ``first``).
    """
    return df.distinct()


def messages(spark: SparkSession, folder: str, columns: tuple[str, ...] | list[str] = MESSAGE_COLUMNS) -> DataFrame:
    """Raw topic records. Copies are not removed here."""
    return table(spark, folder, "messages", columns)


def unique_messages(df: DataFrame) -> DataFrame:
    """Keep one row per ``(topic, partition, offset)``, the name of one record.

    Records exported twice agree in every column, so a hash distinct over the columns read
    removes the copies.
    """
    return df.distinct()


def topic_records(df: DataFrame, topic: str) -> DataFrame:
    """Records of one topic, matched exactly (case and spaces count); the filter reaches the scan."""
    return df.where(F.col("topic") == F.lit(topic))
