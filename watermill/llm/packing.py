"""Packing documents into training sequences of fixed capacity with little waste.

Pieces above a third of the capacity fit at most twice into a sequence: each, from the longest
down, is matched with the longest other one that still fits.  Shorter pieces then go, longest
first, into the tightest gap that holds them.

Pieces of one length are interchangeable, so the plan is made from the number of pieces of each
length, a table no longer than the capacity, and says for runs of equal pieces which sequences
take them.  Every piece then finds its place by its rank among those of its length.  The driver's
work depends on the capacity alone, and no task sees more than its share of the pieces.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watermill.llm.texts import map_batches, texts
from watermill.llm.tokens import TextEncoder, library_encoder
from watermill.settings import materialize

CAPACITY = 4096


def cut_tokens(df: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY, text: str = "text",
               key: str = "doc_id") -> DataFrame:
    """The ids of every text, followed by ``end_id`` and cut into pieces of at most ``capacity`` ids.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids of the document before the piece),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers).  A null or empty text is the
    end id alone; repeated rows are documents of their own.
    """

    def make():
        encode: TextEncoder = library_encoder(vocabulary)
        end = np.array([end_id], "<u4").tobytes()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, pieces, starts, lengths, ids = [], [], [], [], []
            for row, encoded in enumerate(encode(texts(batch, text))):
                encoded += end
                for piece, at in enumerate(range(0, len(encoded), 4 * capacity)):
                    part = encoded[at : at + 4 * capacity]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    ids.append(part)
            return pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(rows, pa.int32())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())], [key, "piece", "start", "length", "ids"])

        return step

    kind = df.schema[key].dataType.simpleString()
    return map_batches(df.select(key, text), make, f"`{key}` {kind}, piece int, start bigint, length bigint, ids binary")


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go, as rows (length, first rank, first sequence, offset), ordered by length and rank.

    A row holds for the ranks up to the next row of its length: each rank goes to the next sequence.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    ranks = np.zeros(capacity + 1, np.int64)
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences (first, count) that have it
    plan, sequences = [], 0

    def put(length: int, count: int, first: int, offset: int) -> None:
        plan.append((length, ranks[length], first, offset))
        ranks[length] += count
        left[length] -= count

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            gaps.setdefault(gap, []).append((first, count))

    for a in range(capacity, capacity // 3, -1):
        while left[a]:
            fitting = np.flatnonzero(left[capacity // 3 + 1 : min(a, capacity - a) + 1])
            b = int(fitting[-1]) + capacity // 3 + 1 if len(fitting) else 0
            pairs = int(left[a] if not b else left[a] // 2 if a == b else min(left[a], left[b]))
            if not pairs:  # one piece left that could only be matched with itself
                b, pairs = int(fitting[-2]) + capacity // 3 + 1 if len(fitting) > 1 else 0, 1
            put(a, pairs, sequences, 0)
            if b:
                put(b, pairs, sequences, a)
            leave(capacity - a - b, sequences, pairs)
            sequences += pairs
    for length in range(capacity // 3, 0, -1):
        while count := int(left[length]):
            gap = min((g for g in gaps if g >= length), default=0)
            if not gap:
                new = -(-count // (capacity // length))
                gaps[capacity] = [(sequences, new)]
                sequences += new
                continue
            first, free = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
            each = min(gap // length, count)
            used = min(free, count // each)
            for k in range(each):
                put(length, used, first, capacity - gap + k * length)
            leave(gap - each * length, first, used)
            leave(gap, first + used, free - used)
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, filling as few sequences as the method can.

    Pieces share a sequence without gaps or overlaps.  All rows are kept, repeated ones too; both
    columns are null where the length is null, below 1 or above the capacity, and replace columns
    of their names.  ``pieces`` is written once, so that every step sees the same rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    spark = pieces.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = F.when(F.col(length).between(1, capacity), F.col(length)).cast("long")
    # Equal lengths are counted in many groups, since one length may hold most pieces.
    dealt = materialize(pieces.withColumns({"_size": size, "_group": F.pmod(F.xxhash64(*pieces.columns), F.lit(groups))}))
    counts = dealt.where("_size is not null").groupBy("_size", "_group").agg(F.count("*").alias("_count"))
    earlier = Window.partitionBy("_size").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_size", "_group", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))
    by_length = {row[0]: row[1] for row in counts.groupBy("_size").agg(F.sum("_count")).collect()}  # at most one row a length
    plan = plan_sequences(by_length, capacity)
    within = Window.partitionBy("_size", "_group").orderBy(*pieces.columns)
    ranked = (dealt.withColumn("_rank", F.row_number().over(within) - 1).join(before, ["_size", "_group"], "left")
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    names = [*pieces.columns, "_size", "_rank"]
    scale = 1 << 40  # more pieces of one length than any corpus has
    keys = plan[:, 0] * scale + plan[:, 1]

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            sizes, ranks = (batch.column(c).fill_null(0).to_numpy(zero_copy_only=False) for c in ("_size", "_rank"))
            none = sizes == 0
            row = np.searchsorted(keys, sizes * scale + ranks, "right") - 1
            found = plan[row] if len(plan) else np.zeros((len(row), 4), np.int64)
            columns = [batch.column(c) for c in pieces_columns]
            columns += [pa.array(found[:, 2] + ranks - found[:, 1], pa.int64(), mask=none), pa.array(found[:, 3], pa.int64(), mask=none)]
            return pa.RecordBatch.from_arrays(columns, [*pieces_columns, "sequence_id", "offset"])

        return step

    pieces_columns = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return map_batches(ranked.select(*names), make, f"{schema}, sequence_id bigint, offset bigint")


def fill_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves, from packed pieces that still carry ``ids``: ``sequence_id`` and its ``ids``.

    A group holds one sequence, so its size is bounded by the capacity.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.where("sequence_id is not null").groupBy("sequence_id").agg(joined.alias("ids"))
