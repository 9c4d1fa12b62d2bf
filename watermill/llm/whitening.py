"""Whitening of embeddings: their leading principal components, each scaled to variance one.

Spark adds up the covariance in passes over the distinct vectors.  Only sums by dimension and by pair
of dimensions reach the driver, where ``contour`` finds the components.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watermill.llm.contour import largest
from watermill.llm.texts import map_batches, written

# Steps that an embedding's entries are cut into for each unit, and the number of the step at zero.
STEPS, ZERO_STEP = 64, 1_000_000
# Larger steps, beyond any embedding's, are held here, as whole numbers of a double end there.
LARGEST_STEP = float(1 << 52)


def cut_steps(df: DataFrame, vector: str) -> DataFrame:
    """``df`` with the steps ``x`` of every usable ``vector``: no null, NaN or infinite entry, and as many
    entries as most vectors have (of equally frequent sizes the larger)."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = df.where(F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
    size = usable.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    steps = F.transform(v, lambda c: F.floor(F.greatest(F.least(c * STEPS, F.lit(LARGEST_STEP)), F.lit(-LARGEST_STEP))) + ZERO_STEP)
    return usable.where(F.size(vector) == (size["size"] if size else 0)).withColumn("x", steps)


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def totals(df: DataFrame, size: int, add: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``size`` numbers that ``add`` gives for each batch of them."""

    def run(batches):
        found = np.zeros(size)
        for batch in batches:
            found += add(batch)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(found)], ["place", "total"])

    sums = df.mapInArrow(run, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
    found = np.zeros(size)
    for row in sums:
        found[row["place"]] = row["total"]
    return found


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """Every usable row's coordinates on the leading principal components, in units of their standard deviation.

    Vectors are cut into steps of 1/64 (see ``cut_steps``), and the covariance is that of the distinct
    results, so that copies do not weigh more.  One row comes back for each row of ``df`` and component,
    numbered from 1 by falling variance:

    * ``n``: the number of distinct vectors, and ``deviation``: the exact sum over dimensions of
      ``(n * x - S)^2``, with ``S`` the sums over them; null beyond 64 bits,
    * ``whitened``: the coordinate, and ``explained``: the component's share of the whole variance,
    * ``identity_error``: how far the covariance of ``whitened``, added up anew, is from the identity.

    There are fewer components if the others have no variance, and so no rows for a table of equal vectors.
    Rows with a null vector or one that is not usable are left out; rows that repeat a key stay.
    """
    rows = cut_steps(df.select(F.col(key).alias("key"), vector), vector).select("key", "x")
    fit = written(rows.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    kind = df.schema[key].dataType.simpleString()
    schema = (f"`{key}` {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    if n == 0:
        return df.sparkSession.createDataFrame([], schema)
    sums = np.array([row["total"] for row in fit.select(F.posexplode("x").alias("place", "x")).groupBy("place")
                     .agg(F.sum("x").alias("total")).orderBy("place").collect()], object)
    size = len(sums)
    # Steps are centred on the whole number next to their mean, so that products stay exact, then on the rest.
    centre = np.array([round(total / n) for total in sums], np.int64)
    offset = np.array([total - n * int(c) for total, c in zip(sums, centre, strict=True)], np.int64)
    rest = offset / n

    def products(batch: pa.RecordBatch) -> np.ndarray:
        centred = (matrix(batch, "x") - centre).astype(float)
        return (centred.T @ centred).ravel()

    covariance = totals(fit, size * size, products).reshape(size, size) / n - np.outer(rest, rest)
    values, vectors = largest(covariance, components)
    found = len(values)
    scaled = vectors / np.sqrt(values)

    def project(batch: pa.RecordBatch) -> np.ndarray:
        return ((matrix(batch, "x") - centre) - rest) @ scaled

    def spread(batch: pa.RecordBatch) -> np.ndarray:
        z = project(batch)
        return np.concatenate([z.sum(axis=0), (z.T @ z).ravel()])

    checked = totals(fit, found + found * found, spread) / n
    mean, square = checked[:found], checked[found:].reshape(found, found)
    error = float(np.abs(square - np.outer(mean, mean) - np.eye(found)).max(initial=0))
    explained = values / np.trace(covariance)

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            x, m = matrix(batch, "x"), batch.num_rows
            centred = x - centre
            widest = float(n) * (float(np.abs(centred).max(initial=0)) + 1)
            # Python's integers only where 64 bits might not do.
            apart = n * centred.astype(np.int64 if size * widest**2 < 1 << 62 else object) - offset
            deviation = [int(d) if d < 1 << 63 else None for d in (apart * apart).sum(axis=1)]
            return pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(np.repeat(np.arange(m), found))), pa.array(np.tile(np.arange(1, found + 1), m), pa.int32()),
                 pa.array(np.full(m * found, n)), pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(m), found))),
                 pa.array(project(batch).ravel()), pa.array(np.tile(explained, m)), pa.array(np.full(m * found, error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

        return step

    return map_batches(rows, make, schema)
