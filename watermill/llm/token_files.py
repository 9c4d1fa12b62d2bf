"""Token files: concatenated ids in document order with Elias-Fano encoded document boundaries.

A token folder is a Parquet dataset with one row per segment, a run of neighbouring documents:

==========  =====================================================================
shard       number of the file's range of documents, ascending with the document id
segment     place of the segment in its shard, from 0
docs        document ids, in order
n_tokens    ids in the segment
id_bytes    width of an id: 2 where the vocabulary allows it, else 4
ids         the ids of all documents, little-endian, one after another
low_bits    bits of each boundary kept in ``low``
low         the low bits of all boundaries, packed
high        the high bits as gaps in unary: boundary i sets bit ``(end_i >> low_bits) + i``
==========  =====================================================================

Boundaries take about two bits a document more than the information they hold, whatever the
segment's length, and any of them can be read without the others.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watermill.llm.texts import map_batches, small_batches, texts
from watermill.llm.tokens import library_encoder

BLOCK_BYTES = 64


@dataclass(frozen=True)
class EliasFano:
    """A sequence of numbers that never falls, in near-minimal space with direct access."""

    low_bits: int
    low: bytes
    high: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        if not len(values):
            return cls(0, b"", b"")
        low_bits = max(0, int((int(values[-1]) + 1) // len(values)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        places = (values >> low_bits) + np.arange(len(values))
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        return cls(low_bits, np.packbits(low.astype(np.uint8).ravel()).tobytes(), np.packbits(high).tobytes())

    def select(self, index: np.ndarray) -> np.ndarray:
        """The numbers at the places ``index``: find the block that holds the i-th set bit, then the bit in it."""
        index = np.asarray(index, np.int64)
        high = np.frombuffer(self.high.ljust(-(-len(self.high) // BLOCK_BYTES) * BLOCK_BYTES, b"\0"), np.uint8)
        blocks = np.unpackbits(high.reshape(-1, BLOCK_BYTES), axis=1)
        before = np.cumsum([0, *blocks.sum(axis=1, dtype=np.int64)])
        block = np.searchsorted(before, index, "right") - 1
        seen = np.cumsum(blocks[block], axis=1, dtype=np.int32)
        bit = (seen <= (index - before[block])[:, None]).sum(axis=1)
        top = block * BLOCK_BYTES * 8 + bit - index
        places = index[:, None] * self.low_bits + np.arange(self.low_bits)
        packed = np.frombuffer(self.low, np.uint8)
        bits = (packed[places >> 3] >> (7 - (places & 7))) & 1 if self.low_bits else np.zeros((len(index), 0), np.int64)
        return (top << self.low_bits) | (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)


SEGMENTS = ("shard int, segment int, docs array<{key}>, n_tokens bigint, id_bytes int, "
            "ids binary, low_bits int, low binary, high binary")


def write_tokens(df: DataFrame, path: str, vocabulary: str, end_id: int, text: str = "text", key: str = "doc_id") -> None:
    """Write the ids of every text, each followed by ``end_id``, to the token folder ``path``.

    Documents lie in ascending order of ``key``, null first; rows that share a key are all kept,
    ordered by a hash of their text.  A null or empty text holds the end id alone.  Ranges of the
    key are encoded in parallel, and the texts move only once.
    """
    small_batches(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(key), F.xxhash64(text)]
    placed = df.select(key, text).repartitionByRange(parts, *order).sortWithinPartitions(*order)

    def make():
        encode = library_encoder(vocabulary)
        width = 2 if vocabulary_size(vocabulary) <= 1 << 16 and end_id < 1 << 16 else 4
        end = np.array([end_id], "<u4").tobytes()
        segment = -1

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal segment
            segment += 1
            encoded = [ids + end for ids in encode(texts(batch, text))]
            ends = EliasFano.encode(np.cumsum([len(ids) // 4 for ids in encoded]))
            ids = np.frombuffer(b"".join(encoded), "<u4")
            docs = batch.column(key)
            row = {"shard": pa.array([TaskContext.get().partitionId()], pa.int32()), "segment": pa.array([segment], pa.int32()),
                   "docs": pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
                   "n_tokens": pa.array([len(ids)], pa.int64()), "id_bytes": pa.array([width], pa.int32()),
                   "ids": pa.array([ids.astype(f"<u{width}").tobytes()], pa.binary()),
                   "low_bits": pa.array([ends.low_bits], pa.int32()), "low": pa.array([ends.low], pa.binary()),
                   "high": pa.array([ends.high], pa.binary())}
            return pa.RecordBatch.from_pydict(row)

        return step

    kind = df.schema[key].dataType.simpleString()
    segments = map_batches(placed, make, SEGMENTS.format(key=kind))
    segments.write.option("compression", "zstd").parquet(path)


def vocabulary_size(vocabulary: str) -> int:
    """Ids that the vocabulary in a tokenizers JSON text has, special ones included."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary).get_vocab_size(with_added_tokens=True)


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """The documents of a token folder: ``key``, ``start`` (ids of all documents before), ``n_tokens``, ``ids_crc32``.

    ``ids_crc32`` is the checksum of the ids as little-endian unsigned 32-bit integers.
    """
    small_batches(spark)
    segments = spark.read.parquet(path)
    kind = segments.schema["docs"].dataType.elementType.simpleString()

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            out = [read_segment(row, key) for row in batch.to_pylist()]
            return pa.Table.from_batches(out).combine_chunks().to_batches()[0]

        def read_segment(row: dict, key: str) -> pa.RecordBatch:
            n = len(row["docs"])
            ends = EliasFano(row["low_bits"], row["low"], row["high"]).select(np.arange(n))
            starts = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
            return pa.RecordBatch.from_pydict({
                key: pa.array(row["docs"], batch_kind), "shard": pa.array([row["shard"]] * n, pa.int32()),
                "segment": pa.array([row["segment"]] * n, pa.int32()), "local": pa.array(starts, pa.int64()),
                "n_tokens": pa.array(ends - starts, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})

        return step

    from pyspark.sql.pandas.types import to_arrow_type

    batch_kind = to_arrow_type(segments.schema["docs"].dataType.elementType)
    docs = map_batches(segments, make, f"`{key}` {kind}, shard int, segment int, local bigint, n_tokens bigint, ids_crc32 bigint")
    # Ids before each shard, then before each segment in its shard.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select("shard", F.sum("n").over(before).alias("shards_before"))
    within = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select("shard", "segment", F.sum("n_tokens").over(within).alias("segments_before")).join(shards, "shard")
    start = F.coalesce("shards_before", F.lit(0)) + F.coalesce("segments_before", F.lit(0)) + F.col("local")
    return docs.join(starts, ["shard", "segment"]).select(key, start.alias("start"), "n_tokens", "ids_crc32")
