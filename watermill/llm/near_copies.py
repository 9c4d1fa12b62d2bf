"""Near copies among documents: five-word shingles, dart signatures, banded joins, exact similarity.

Two texts are near copies when the Jaccard similarity of their shingle sets is at least the
threshold; chains of near copies form a class.  Signatures are cut into bands, and texts that
agree in a band meet in a bucket.  First a bucket hands on only the pairs that tie its texts together
by their most similar signatures, a few for each text, and these are compared exactly.  That forms
most classes; then all texts of a bucket that are still in different classes and may be similar are
compared as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watermill.llm.components import components
from watermill.llm.darts import signatures
from watermill.llm.rolling import StretchHash, mix
from watermill.llm.texts import Batches, binary_texts, by_group, map_batches, small_batches
from watermill.settings import materialize, new_run_dir

WORDS, THRESHOLD = 5, 0.8
# A pair at the threshold shares no band once in 300,000 times.
BANDS, ROWS = 32, 5
# Texts of one bucket that a task compares with each other at once; a larger bucket is dealt into groups.
CROWD = 2_000
# Bytes of text hashed at once; longer texts are cut, with the shingles over the cut kept whole.
BLOCK_BYTES = 1 << 21


def shingles(text: bytes, words: int = WORDS) -> np.ndarray:
    """The different shingles of a text as sorted hashes.

    Words are parted by ASCII white space, and ASCII capitals count as lower case.  A shorter text
    is one shingle; a text without words has none.
    """
    split = text.lower().split()
    if len(split) <= words:
        split, words = [b" ".join(split)] if split else [], 1
    found = []
    step = max(1, BLOCK_BYTES * len(split) // max(1, len(text)))
    for at in range(0, len(split) - words + 1, step):
        part = split[at : at + step + words - 1]
        ends = np.cumsum([len(word) + 1 for word in part])
        starts = np.concatenate([[0], ends[:-1]])
        found.append(StretchHash(b" ".join(part) + b" ")(starts[: len(part) - words + 1], ends[words - 1 :]))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def packed_hashes(hashes: np.ndarray) -> bytes:
    """Sorted different 32-bit hashes in 25 bits each and 32 bytes: their lower bytes, then a bitmap of the rising highest ones."""
    high = np.zeros(len(hashes) + 256, bool)
    high[(hashes >> 24) + np.arange(len(hashes))] = True
    return hashes.view(np.uint8).reshape(-1, 4)[:, :3].tobytes() + np.packbits(high).tobytes()


def unpacked_hashes(packed: bytes) -> np.ndarray:
    """The hashes that ``packed_hashes`` packed."""
    size = (8 * len(packed) - 256) // 25
    data = np.frombuffer(packed, np.uint8)
    hashes = np.empty((size, 4), np.uint8)
    hashes[:, :3] = data[: 3 * size].reshape(-1, 3)
    hashes[:, 3] = np.flatnonzero(np.unpackbits(data[3 * size :])) - np.arange(size)
    return hashes.view("<u4").ravel()


def sketch(df: DataFrame, text: str, key: str) -> DataFrame:
    """For every row its ``node``, equal for equal texts, its ``buckets``, its ``signature`` (a byte for each
    coordinate) and its ``shingles`` (32-bit hashes, packed)."""

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = [shingles(body) for body in binary_texts(batch, text)]
            sizes = [len(x) for x in sets]
            flat = np.concatenate(sets)
            darts = signatures(np.repeat(np.arange(len(sets)), sizes), flat, np.ones(len(flat)), len(sets), BANDS * ROWS)
            bands = darts.reshape(len(sets), BANDS, ROWS)
            buckets = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(ROWS):
                buckets = mix(buckets + bands[:, :, row])
            nodes = [mix(np.array([x.sum(dtype=np.uint64) + np.uint64(len(x))]))[0] if len(x) else None for x in sets]
            ends = np.cumsum([0, *(BANDS if n else 0 for n in sizes)])
            buckets = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(buckets[np.array(sizes) > 0].ravel().view(np.int64)))
            hashes = [packed_hashes(np.unique((x >> np.uint64(32)).astype("<u4"))) for x in sets]
            signs = pa.array([row.tobytes() for row in (darts >> np.uint64(40)).astype(np.uint8)], pa.binary())
            return pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array([None if n is None else int(n.view(np.int64)) for n in nodes], pa.int64()), buckets, signs, pa.array(hashes, pa.binary())],
                ["id", "node", "buckets", "signature", "shingles"])

        return step

    kind = df.schema[key].dataType.simpleString()
    return map_batches(df.select(key, text), make, f"id {kind}, node bigint, buckets array<bigint>, signature binary, shingles binary")


def near_copies(df: DataFrame, threshold: float = THRESHOLD, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row ``key``, ``class_id`` (the smallest key of its class) and ``kept``, true for one row of each class.

    Texts of equal shingles are copies whatever their spacing or case.  A row without words, or
    with a null key, is a class of its own and kept.  Of rows that share the smallest key of a
    class all are kept, as they cannot be told apart.
    """
    spark = df.sparkSession
    small_batches(spark)
    path = new_run_dir(spark, "near-copies")
    sketch(df, text, key).write.parquet(path)
    sketched = spark.read.parquet(path)
    links = similar_pairs(sketched, threshold)
    roots = components(links, "node", "leader")
    firsts = sketched.where("node is not null").groupBy("node").agg(F.min("id").alias("first"))
    rooted = firsts.join(roots.withColumnRenamed("item", "node"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = rooted.groupBy("root").agg(F.min("first").alias("class_id"))
    known = rooted.join(classes, "root").select("node", "class_id")
    class_id = F.coalesce("class_id", "id")
    return sketched.select("id", "node").join(known, "node", "left").select(
        F.col("id").alias(key), class_id.alias("class_id"), F.coalesce(F.col("id") == class_id, F.lit(True)).alias("kept"))


def similar_pairs(sketched: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``node``, ``leader``) of texts that tie every class together."""
    members = sketched.select("node", F.posexplode("buckets").alias("band", "bucket")).distinct()
    buckets = materialize(members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("node"), F.max("node").alias("leader")).where("n > 1"))
    # Most buckets hold two texts, which are their only pair; in larger ones signatures tell which pairs count.
    pairs = buckets.where("n = 2").select("node", "leader")
    large = materialize(members.join(buckets.where("n > 2").select("bucket", "n"), "bucket"))
    signed = sketched.select("node", "signature").dropDuplicates(["node"])
    # A crowded bucket is dealt anew in every band, so that texts parted in one meet in another.
    part = F.pmod(F.xxhash64("node", "bucket"), F.ceil(F.col("n") / CROWD))
    groups = large.join(signed, "node").select(F.xxhash64("bucket", part).alias("group"), "node", "signature")
    nearest = groups.repartition("group").sortWithinPartitions("group").mapInArrow(nearest_pairs(threshold), "node bigint, leader bigint")
    pairs = materialize(pairs.union(nearest).select(F.least("node", "leader").alias("node"), F.greatest("node", "leader").alias("leader")).distinct())
    used = pairs.select("node").union(pairs.select("leader")).distinct()
    sets = sketched.select("node", "shingles").join(used, "node", "left_semi").dropDuplicates(["node"])
    roots = materialize(components(compare(pairs, materialize(sets), threshold), "node", "leader").toDF("node", "leader"))
    return roots.union(links_between(large, roots, sketched, threshold))


def links_between(large: DataFrame, roots: DataFrame, sketched: DataFrame, threshold: float) -> DataFrame:
    """Similar pairs that join the classes ``roots`` (``node``, ``leader``) within the buckets of ``large``.

    A crowded bucket is dealt into blocks, and each two blocks meet in a group of their own.  Texts of
    its largest class have blocks to themselves, which need not meet each other.
    """
    placed = large.select("bucket", "band", "node").join(roots, "node", "left").withColumn("root", F.coalesce("leader", "node")).drop("leader")
    tallies = placed.groupBy("bucket", "root").agg(F.count("*").alias("size")).groupBy("bucket")
    mixed = tallies.agg(F.sum("size").alias("n"), F.max(F.struct("size", "root")).alias("main")).where("main.size < n")
    alone = F.when(F.col("n") > CROWD, F.col("main.size")).otherwise(F.lit(0))
    blocks = [F.ceil(size * 2 / CROWD).cast("int") for size in (F.col("n") - alone, alone)]
    mixed = mixed.select("bucket", F.when(alone > 0, F.col("main.root")).alias("main"), blocks[0].alias("others"), blocks[1].alias("mains"))
    is_main = F.coalesce(F.col("root") == F.col("main"), F.lit(False))
    dealt = F.xxhash64("node")
    own = F.when(is_main, F.col("others") + F.pmod(dealt, F.greatest("mains", F.lit(1)))).otherwise(F.pmod(dealt, F.col("others"))).cast("int")
    last = F.col("others") + F.when(is_main, F.lit(0)).otherwise(F.col("mains")) - 1
    met = placed.join(mixed, "bucket").select("bucket", "band", "node", "root", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    group = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    met = met.select(group.alias("group"), "band", "node", "root", (F.col("own") > F.col("other")).alias("second"))
    signed = sketched.select("node", "buckets", "signature").dropDuplicates(["node"])
    least = least_alike(threshold)

    def still_open(batches: Batches) -> Batches:
        for rows in by_group(batches):
            yield from rows.take(np.unique(np.concatenate(open_pairs(rows, least)))).to_batches()

    def compared(batches: Batches) -> Batches:
        for rows in by_group(batches):
            found = np.array(similar_classes(rows, least, threshold), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["node", "leader"])

    # Only texts that are left with someone to be compared with bring their shingles.
    met = met.join(signed, "node").repartition("group").sortWithinPartitions("group")
    left = materialize(met.mapInArrow(still_open, met.schema))
    sets = sketched.select("node", "shingles").join(left.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
    return left.join(sets, "node").repartition("group").sortWithinPartitions("group").mapInArrow(compared, "node bigint, leader bigint")


def open_pairs(rows: pa.Table, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of two texts each that are in different classes, may be similar and share no earlier band."""
    second = rows.column("second").to_numpy()
    left, right = np.flatnonzero(~second), np.flatnonzero(second)
    within = not len(right)  # a block that meets itself
    if within:
        right = left
    roots = rows.column("root").to_numpy()
    near = roots[left][:, None] != roots[right][None, :]
    if not near.any():
        return left[:0], right[:0]
    buckets = np.array(rows.column("buckets").to_pylist(), np.int64)
    for earlier in buckets.T[: rows.column("band")[0].as_py()]:
        near &= earlier[left][:, None] != earlier[right][None, :]
    alike = np.zeros(near.shape, np.uint8)
    for coordinate in signature_bytes(rows).T:
        alike += coordinate[left][:, None] == coordinate[right][None, :]
    near &= alike >= least
    first, other = np.nonzero(np.triu(near) if within else near)
    return left[first], right[other]


def similar_classes(rows: pa.Table, least: int, threshold: float) -> list[tuple[int, int]]:
    """Pairs of similar texts that join all classes of a group that have any."""
    sets = [unpacked_hashes(x) for x in rows.column("shingles").to_pylist()]
    hashes = np.unique(np.concatenate(sets))
    sets = [np.searchsorted(hashes, x) for x in sets]
    nodes, roots = rows.column("node").to_numpy(), rows.column("root").to_numpy().copy()
    marked, found = np.zeros(len(hashes), bool), []
    left, right = open_pairs(rows, least)
    starts = np.flatnonzero(np.diff(left, prepend=-1))
    for one, others in zip(left[starts], np.split(right, starts[1:]), strict=True):
        marked[sets[one]] = True
        for other in others:
            if roots[one] != roots[other]:
                both = np.count_nonzero(marked[sets[other]])
                if both >= threshold * (len(sets[one]) + len(sets[other]) - both):
                    found.append((nodes[one], nodes[other]))
                    roots[roots == roots[other]] = roots[one]
        marked[sets[one]] = False
    return found


def signature_bytes(rows: pa.Table) -> np.ndarray:
    """The signatures as a row of coordinates for each text."""
    return np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(len(rows), BANDS * ROWS)


def least_alike(threshold: float) -> int:
    """Coordinates in which the signatures of two similar texts agree at least, but for one pair in 30,000."""
    size = BANDS * ROWS
    return int(size * threshold - 4 * (size * threshold * (1 - threshold)) ** 0.5)


def nearest_pairs(threshold: float):
    """A function over rows sorted by ``group`` that gives the pairs worth an exact comparison.

    Within a group they are a spanning forest of the most similar signatures, and every text's
    nearest other one: at most two pairs a text.
    """
    least = least_alike(threshold)

    def forest(nodes: np.ndarray, signs: np.ndarray) -> np.ndarray:
        alike = np.zeros((len(nodes), len(nodes)), np.uint8)
        for coordinate in signs.T:
            alike += coordinate[:, None] == coordinate[None, :]
        np.fill_diagonal(alike, 0)
        alike[alike < least] = 0
        part, found = np.arange(len(nodes)), []
        while True:
            best = alike.argmax(axis=1)
            value = alike[np.arange(len(nodes)), best]
            if not found:
                near = np.flatnonzero(value)
                found.append(np.stack([nodes[near], nodes[best[near]]]))
            if not value.any():
                return np.concatenate(found, axis=1)
            # Each part takes the strongest link that leaves it.
            order = np.argsort(value, kind="stable")
            strongest = np.zeros(len(nodes), np.int64)
            strongest[part[order]] = order
            chosen = np.unique(strongest[part])
            chosen = chosen[value[chosen] > 0]
            found.append(np.stack([nodes[chosen], nodes[best[chosen]]]))
            left, right = part[chosen], part[best[chosen]]
            while (left != right).any():
                low, high = np.minimum(left, right), np.maximum(left, right)
                label = np.arange(len(nodes))
                np.minimum.at(label, high, low)
                part = label[part]
                left, right = label[left], label[right]
            alike[part[:, None] == part[None, :]] = 0

    def run(batches: Batches) -> Batches:
        for rows in by_group(batches):
            found = forest(rows.column("node").to_numpy(), signature_bytes(rows))
            yield pa.RecordBatch.from_arrays([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64())], ["node", "leader"])

    return run


def compare(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose shingle sets have at least the similarity ``threshold``."""

    def check(batches):
        for batch in batches:
            kept = []
            for left, right in zip(batch.column("shingles").to_pylist(), batch.column("others").to_pylist(), strict=True):
                both = np.concatenate([unpacked_hashes(left), unpacked_hashes(right)])
                total = len(np.unique(both))
                kept.append(len(both) - total >= threshold * total)
            yield batch.select(["node", "leader"]).filter(pa.array(kept, pa.bool_()))

    leaders = sets.select(F.col("node").alias("leader"), F.col("shingles").alias("others"))
    return pairs.join(sets, "node").join(leaders, "leader").select("node", "leader", "shingles", "others").mapInArrow(check, "node bigint, leader bigint")
