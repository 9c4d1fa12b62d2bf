"""Passing whole texts through Python tasks in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watermill.settings import new_run_dir
from watermill.sources.tables import table

# Rows handed to a Python task at once. Texts may be long, so batches hold few of them.
ROWS_PER_BATCH = 256

Batches = Iterator[pa.RecordBatch]


def read(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read ``columns`` of table ``name`` for jobs that pass whole texts through Python."""
    small_batches(spark)
    return table(spark, folder, name, columns)


def small_batches(spark: SparkSession) -> None:
    """Hand Python tasks few rows at once, so that a run of very long texts fits in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def map_batches(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply a function to every Arrow batch of ``df``; ``make`` builds it once per task (caches, vocabularies)."""

    def run(batches: Batches) -> Batches:
        step = make()
        for batch in batches:
            yield step(batch)

    return df.mapInArrow(run, schema)


def by_group(batches: Batches, *columns: str) -> Iterator[pa.Table]:
    """The rows of each group, from batches sorted by the whole numbers in ``columns`` (default: ``group``)."""
    columns = columns or ("group",)
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy() for name in columns])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), len(batch)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if start == end:
                continue
            key = tuple(keys[:, start])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def binary_texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return [value or b"" for value in batch.column(column).cast(pa.binary()).to_pylist()]


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a column; null counts as empty."""
    return [value or "" for value in batch.column(column).to_pylist()]


def hashed_below(rows: int, total: Column | int, *columns: str) -> Column:
    """Whether a row's hash of ``columns`` is among the smallest, so that a little over ``rows`` of ``total`` rows remain.

    Sorting only these for a sample of ``rows`` keeps the last task's work apart from the number of partitions.
    """
    share = (1.2 * rows + 100) / F.greatest(F.lit(total).cast("double"), F.lit(1.0))
    return F.xxhash64(*columns) / F.lit(2.0**64) + 0.5 <= share


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the cluster's shared storage and read it from there.

    Many narrow rows take less than half the space of a checkpoint this way.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
