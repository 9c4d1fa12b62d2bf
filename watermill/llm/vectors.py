"""Near-duplicate vectors by Euclidean hashing with an exact cosine check.

On unit vectors a cosine is a distance.  A random projection, shifted and cut into steps of fixed
width, puts near vectors into the same step more often than far ones; several such steps together
name a bucket, and several tables of buckets make it unlikely that a near pair meets nowhere.  The
more rows there are, the more steps name a bucket, so buckets of unrelated vectors stay small.

Only numbers of vectors are dealt into buckets.  The vectors themselves follow where a bucket holds
more than one, and buckets that hold the same vectors are compared once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watermill.llm.components import components
from watermill.llm.texts import Batches, by_group, map_batches, written
from watermill.settings import materialize

# Vectors of one bucket that a task compares with as many others at once.
BLOCK = 1_000
# Unrelated vectors that may share a bucket, and the share of pairs at the threshold that may meet nowhere.
STRANGERS, MISSED = 1, 0.0001


@dataclass(frozen=True)
class Hashing:
    """Bucket tables: ``tables`` of them, each naming a bucket by ``steps`` projections cut at ``width``."""

    tables: int = 16
    steps: int = 6
    width: float = 1.2
    seed: int = 7

    @classmethod
    def suited(cls, rows: int, threshold: float, width: float = 1.2) -> Hashing:
        """Steps and tables for that many rows, of which pairs with a cosine of ``threshold`` must meet."""

        def shared(distance: float) -> float:
            """The chance that two vectors at a distance fall into one step."""
            x = width / max(distance, 1e-9)
            return math.erf(x / math.sqrt(2)) - math.sqrt(2 / math.pi) / x * (1 - math.exp(-x * x / 2))

        steps = max(4, math.ceil(math.log(max(1, rows) / STRANGERS) / -math.log(shared(math.sqrt(2)))))
        met = min(shared(math.sqrt(max(0.0, 2 - 2 * threshold))) ** steps, 1 - 1e-9)
        return cls(max(4, math.ceil(math.log(MISSED) / math.log1p(-met))), steps, width)

    def buckets(self, unit: np.ndarray) -> np.ndarray:
        """One bucket number per vector and table."""
        rng = np.random.default_rng([self.seed, unit.shape[1]])
        lines = rng.standard_normal((unit.shape[1], self.tables * self.steps))
        shift = rng.uniform(0, self.width, self.tables * self.steps)
        cells = np.floor((unit @ lines + shift) / self.width).astype(np.int64).reshape(len(unit), self.tables, self.steps)
        mix = rng.integers(1, 1 << 62, self.steps) | 1
        return (cells * mix).sum(axis=2)


def near_vectors(df: DataFrame, threshold: float = 0.98, hashing: Hashing | None = None, key: str = "vec_id",
                 vector: str = "embedding", label: str = "label") -> DataFrame:
    """For every row: ``n_links`` (other rows whose cosine is at least ``threshold``), ``component_id`` and ``kept``.

    Only rows with equal labels are compared.  A row whose label or vector is null, or whose
    vector is zero, empty or has null or non-finite parts, has no links and is kept.  Equal vectors
    are compared once and counted as often as they occur.  ``component_id`` is the smallest key
    that links lead to.  Rows that repeat a key count as rows of their own and share a component.
    ``hashing`` is suited to the number of rows unless given.
    """
    hashing = hashing or Hashing.suited(df.count(), threshold)
    body = F.col(vector) if df.schema[vector].dataType.simpleString() == "array<float>" else F.col(vector).cast("array<double>")
    rows = df.select(F.col(key).alias("id"), F.col(label).alias("label"), body.alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("v", lambda x: x != 0)
    # Equal vectors of a label share two hashes, 128 bits together.
    same = F.struct(F.xxhash64("label", "v").alias("a"), F.xxhash64(F.lit(1), "v", "label").alias("b"))
    rows = rows.withColumn("same", F.when(usable, same))
    # One node for each distinct vector; written once, so that its number stays the same.
    nodes = (rows.where("same is not null").groupBy("same").agg(F.count("*").alias("copies"), F.min("id").alias("first"), F.first("label").alias("label"), F.first("v").alias("v"))
             .withColumn("node", F.monotonically_increasing_id()))
    nodes = written(with_buckets(nodes, hashing), "vectors")
    found = materialize(compare(nodes, threshold))
    counts = found.groupBy("node").agg(F.sum("links").alias("others"))
    roots = components(found, "node", "root").withColumnRenamed("item", "node")
    joined = (nodes.select("same", "copies", "first", "node").join(counts, "node", "left").join(roots, "node", "left")
              .select("same", "copies", "first", "others", F.coalesce("root", "node").alias("root")))
    smallest = joined.groupBy("root").agg(F.min("first").alias("component"))
    known = joined.join(smallest, "root").select("same", "component", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component", "id")
    return rows.select("id", "same").join(known, "same", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def unit_vectors(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors of ``size`` numbers each as rows of length 1, in double precision."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    unit = values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    unit /= np.abs(unit).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return unit / np.linalg.norm(unit, axis=1, keepdims=True)


def with_buckets(nodes: DataFrame, hashing: Hashing) -> DataFrame:
    """Add every vector's bucket in each table as ``codes``."""

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            vectors = batch.column("v")
            sizes = vectors.value_lengths().to_numpy()
            codes = np.zeros((len(sizes), hashing.tables), np.int64)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                codes[at] = hashing.buckets(unit_vectors(vectors.take(pa.array(at)), int(size)))
            ends = np.arange(len(sizes) + 1, dtype=np.int32) * hashing.tables
            return batch.append_column("codes", pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.ravel())))

        return step

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
    return map_batches(nodes, make, f"{columns}, codes array<bigint>")


def compare(nodes: DataFrame, threshold: float) -> DataFrame:
    """Per vector and group of comparisons: ``node``, its ``links`` (copies counted) and the smallest node they lead to.

    A bucket is compared in blocks, so one that holds very many vectors is spread over many tasks.
    A pair that shares several buckets counts in the first of them only.
    """
    bucket = ["label", "size", "table", "code"]
    member = nodes.select("node", "label", F.size("v").alias("size"), F.posexplode("codes").alias("table", "code"))
    held = [F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("y")]
    shared = member.groupBy(*bucket).agg(F.count("*").alias("n"), *held).where("n > 1")
    # Of buckets with the same members only that of the first table is needed.
    first = shared.groupBy("n", "x", "y").agg(F.min(F.struct("table", "code", "label", "size")).alias("b")).select("b.*", "n")
    first = materialize(first.withColumn("bucket", F.monotonically_increasing_id()))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = member.join(first, bucket).select("bucket", "table", "node", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("own"))
    # Each block meets every block of its bucket, itself included, in a group of their own.
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = ["bucket", "low", "high"]
    met = met.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "table", "node")
    dealt = met.join(nodes.select("node", "copies", "v", "codes"), "node").repartition(*group).sortWithinPartitions(*group)

    def links(batches: Batches) -> Batches:
        for rows in by_group(batches, *group):
            yield linked(rows, threshold)

    return dealt.mapInArrow(links, "node bigint, links bigint, root bigint")


def linked(rows: pa.Table, threshold: float) -> pa.RecordBatch:
    """The links between the two blocks of a group, or within its only one."""
    nodes, copies, own = (rows.column(name).to_numpy() for name in ("node", "copies", "own"))
    low, high, table = (rows.column(name)[0].as_py() for name in ("low", "high", "table"))
    units = unit_vectors(rows.column("v"), len(rows.column("v")[0]))
    codes = rows.column("codes").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
    near = units[left] @ units[right].T >= threshold
    if low == high:
        np.fill_diagonal(near, False)
    one, other = np.nonzero(near)
    one, other = left[one], right[other]
    new = (codes[one, :table] != codes[other, :table]).all(axis=1)
    one, other = one[new], other[new]
    if low != high:
        one, other = np.concatenate([one, other]), np.concatenate([other, one])
    links = np.bincount(one, copies[other], len(rows)).astype(np.int64)
    some = links > 0
    found = [nodes[some], links[some], reached(one, other, nodes)[some]]
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["node", "links", "root"])


def reached(one: np.ndarray, other: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The smallest node that links between places lead to, for each place."""
    while True:
        roots = nodes.copy()
        np.minimum.at(roots, one, nodes[other])
        if (roots == nodes).all():
            return roots
        nodes = roots
