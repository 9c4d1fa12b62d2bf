"""Removing passages that occur more than once in a corpus, by prefix-free parsing.

Rolling hashes pick triggers in a text such that every string of ``LENGTH`` bytes holds one, and
the trigger it starts with depends on that string alone.  The strings that start with one trigger
form a phrase.  Repeated text is therefore parsed into the same phrases wherever it stands, and
most of the work is done once for each phrase of the dictionary instead of each position:

1. A phrase whose trigger occurs once in the corpus holds no repeated string.
2. A phrase that occurs more than once in the parse is repeated whole.
3. Where a repeated passage begins or ends within a phrase, the phrase is spelled out.  Suffix arrays over
   the phrases spelled out, one for each share of the triggers, put equal strings side by side.

Equal strings have equal triggers at equal places, so the arrays hold only the suffixes that start with a trigger
and the texts before triggers, read backwards.  They are sorted to ``LENGTH`` bytes, all that removal asks for.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watermill.llm.rolling import StretchHash, mix
from watermill.llm.texts import binary_texts, map_batches, small_batches, written

LENGTH = 200
TRIGGER = 32
# Positions parsed at once; a longer text is parsed in parts.
PART_BITS = 20
PLACE = np.uint64((1 << PART_BITS + 1) - 1)
# Phrases in one suffix array, of about 300 bytes each.
SORTED = 5_000
# Of a trigger with more phrases than this, strings are counted by their hashes.
CROWDED = 25_000


@dataclass
class Phrases:
    """One part of a text: its strings by start, grouped into phrases."""

    at: int
    hashes: StretchHash
    trigger: np.ndarray  # place of each phrase's trigger
    first: np.ndarray  # start of its first string
    last: np.ndarray  # and of its last one
    trigger_hash: np.ndarray
    phrase_hash: np.ndarray


def parse(text: bytes) -> list[Phrases]:
    """The phrases of a text; one shorter than ``LENGTH`` has none."""
    found = []
    for at in range(0, len(text) - LENGTH + 1, 1 << PART_BITS):
        part = text[at : at + (1 << PART_BITS) + LENGTH - 1]
        hashes = StretchHash(part)
        grams = hashes.windows(TRIGGER)
        # The least hash in every string; of equal ones the leftmost, as the place is the lower part.
        least = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
        reach, width = 1, LENGTH - TRIGGER + 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        strings = len(part) - LENGTH + 1
        place = (np.minimum(least[:strings], least[width - reach : width - reach + strings]) & PLACE).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1])
        last = np.concatenate([first[1:], [strings]]) - 1
        trigger = place[first]
        whole = mix(hashes(first, last + LENGTH) + ((trigger - first) << 20 | (last - first)).astype(np.uint64))
        found.append(Phrases(at, hashes, trigger, first, last, grams[trigger], whole))
    return found


def within(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def hash_set(values: list[int] | None) -> np.ndarray:
    return np.sort(np.array(values or [], np.int64).view(np.uint64))


def squeeze(df: DataFrame, column: str) -> DataFrame:
    """``df`` with the texts of ``column`` compressed: they are nearly all that a join has to move."""
    names = df.columns

    def make():
        pack = zstandard.ZstdCompressor(level=1).compress

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            packed = [None if body is None else pack(body) for body in batch.column(column).cast(pa.binary()).to_pylist()]
            return pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()) if name == column else batch.column(name) for name in names], names)

        return step

    return map_batches(df, make, ", ".join(f"`{name}` {'binary' if name == column else df.schema[name].dataType.simpleString()}" for name in names))


def unpacked(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """The texts that ``squeeze`` compressed."""
    unpack = zstandard.ZstdDecompressor().decompress
    return [None if body is None else unpack(body) for body in batch.column(column).to_pylist()]


def remove_repeats(df: DataFrame, text: str = "text") -> DataFrame:
    """Cut every byte covered by a 200-byte string that also starts elsewhere in the corpus.

    Adds ``n_bytes``, the removed ``spans`` (``start``, ``stop``, in bytes) and ``kept``, the
    remaining bytes joined, to every row; columns of these names are replaced.  All occurrences go,
    those in the same text and overlapping ones included.  Texts count as UTF-8 bytes, a null one as empty, and rows that
    repeat each other as texts of their own; a text shorter than 200 bytes stays whole.
    """
    small_batches(df.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    # Equal texts lose the same bytes, so results are kept by text, not by row.
    own = [name for name in df.columns if name not in ("n_bytes", "spans", "kept")]
    digest = F.xxhash64(body, F.octet_length(body)).alias("_digest")
    texts = df.select(digest.alias("digest"), body.alias("text")).where(F.octet_length("text") >= LENGTH)
    listed = map_batches(texts, list_phrases, "digest bigint, trigger bigint, phrase bigint")
    triggers = listed.groupBy("trigger").agg(F.count("*").alias("n")).where("n > 1").select("trigger")
    found = written(listed.join(triggers, "trigger"), "phrases")
    phrases = found.groupBy("trigger", "phrase").agg(F.count("*").alias("n"), F.min("digest").alias("speller"))
    # Where a trigger also has phrases that occur once, one text spells out its repeated phrases.
    mixed = written(phrases.groupBy("trigger").agg(F.count_if(F.col("n") == 1).alias("single"), F.count("*").alias("phrases"))
                    .where("single > 0"), "mixed-triggers")
    whole = phrases.where("n > 1").join(mixed, "trigger", "left").select(
        "phrase", F.when(F.col("single").isNotNull(), F.col("speller")).alias("speller"), F.lit(True).alias("whole"))
    known = written(found.join(whole, "phrase", "left").groupBy("digest").agg(
        F.collect_set("trigger").alias("triggers"), F.collect_set(F.when(F.col("whole"), F.col("phrase"))).alias("phrases"),
        F.collect_set(F.when(F.col("speller") == F.col("digest"), F.col("phrase"))).alias("spelled")), "known-phrases")
    # A text that occurs more than once is spelled out once.
    spelled = map_batches(squeeze(texts, "text").dropDuplicates(["digest"]).join(known, "digest"), spell_phrases,
                          "digest bigint, trigger bigint, phrase bigint, single boolean, body binary")
    runs = repeated_runs(spelled, mixed)
    marks = known.select("digest", "phrases").join(runs.groupBy("digest").agg(F.collect_list(F.struct("phrase", "first", "last")).alias("runs")), "digest", "left")
    marked = squeeze(df.select(*own, digest), text).join(marks.toDF("_digest", "_phrases", "_runs"), "_digest", "left").drop("_digest")
    schema = ", ".join(f"`{name}` {df.schema[name].dataType.simpleString()}" for name in own)
    return map_batches(marked, lambda: cut_repeats(text, own), f"{schema}, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary")


def repeated_runs(spelled: DataFrame, mixed: DataFrame) -> DataFrame:
    """Which strings of the ``single`` phrases occur elsewhere: ``digest``, ``phrase``, and the ``first`` and ``last`` of each run.

    Equal strings have equal triggers, so the phrases of one trigger meet in one suffix array.  A trigger
    with too many phrases for that has its strings counted by their hashes, which Spark can spread.
    """
    crowded = mixed.where(F.col("phrases") > CROWDED).select("trigger")
    tasks = 1 + (mixed.agg(F.sum("phrases")).first()[0] or 0) // SORTED
    schema = "digest bigint, phrase bigint, first int, last int"
    if crowded.isEmpty():
        return spelled.groupBy(F.pmod(F.xxhash64("trigger"), F.lit(tasks))).applyInPandas(sort_suffixes, schema)
    sorted_ones = spelled.join(crowded, "trigger", "left_anti").groupBy(F.pmod(F.xxhash64("trigger"), F.lit(tasks))).applyInPandas(sort_suffixes, schema)
    starts = F.sequence(F.lit(0), F.octet_length("body") - LENGTH)
    strings = spelled.join(crowded, "trigger").select(
        "digest", "trigger", "phrase", "single", F.posexplode(F.transform(starts, lambda i: F.xxhash64(F.substring("body", i + 1, F.lit(LENGTH))))).alias("at", "string"))
    twice = strings.groupBy("trigger", "string").count().where("count > 1").select("trigger", "string")
    counted = strings.where("single").join(twice, ["trigger", "string"]).select("digest", "phrase", F.col("at").alias("first"), F.col("at").alias("last"))
    return sorted_ones.unionByName(counted)


def sort_suffixes(rows: pd.DataFrame) -> pd.DataFrame:
    """The runs of repeated strings, from suffix arrays over all phrases of one task.

    Strings are equal if their triggers stand at the same place and they agree on both sides of it.
    """
    sizes = rows["body"].str.len().to_numpy()
    # Only strings that lie within a phrase count, not those that reach into the next one.
    counts = sizes - LENGTH + 1
    row = np.repeat(np.arange(len(rows)), counts)
    at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    strings = np.repeat(np.cumsum(sizes) - sizes, counts) + at
    data = b"".join(rows["body"])
    triggers = np.concatenate([np.repeat(part.at + part.trigger, part.last - part.first + 1) for part in parse(data)])[strings]
    places, trigger = np.unique(triggers, return_inverse=True)
    before = triggers - strings  # bytes of each string that precede its trigger
    most = LENGTH - TRIGGER
    padded = np.frombuffer(bytes(most) + data + bytes(LENGTH), np.uint8)
    depths = np.arange(most + 1)
    left = alike(np.lib.stride_tricks.sliding_window_view(padded, most)[places][:, ::-1], depths)
    right = alike(np.lib.stride_tricks.sliding_window_view(padded, LENGTH)[places + most], LENGTH - depths)
    # Eight bits for the place, and 28 for each number of a suffix.
    rank = ranked((before << 56 | left[before, trigger].astype(np.int64) << 28 | right[before, trigger]).view(np.uint64))
    repeated = (np.bincount(rank)[rank] > 1) & rows["single"].to_numpy(bool)[row]
    row, at = row[repeated], at[repeated]
    opens = np.ones(len(row), bool)
    opens[1:] = (np.diff(row) != 0) | (np.diff(at) != 1)
    first, last = np.flatnonzero(opens), np.flatnonzero(np.append(opens[1:], True)[: len(row)])
    return pd.DataFrame({"digest": rows["digest"].to_numpy()[row[first]], "phrase": rows["phrase"].to_numpy()[row[first]], "first": at[first], "last": at[last]})


def alike(suffixes: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """For each depth, a number for every suffix (a row of bytes) that those which begin with the same so many bytes share."""
    suffixes = np.ascontiguousarray(suffixes)
    order = np.argsort(suffixes.view(f"S{suffixes.shape[1]}").ravel())
    suffixes = suffixes[order]
    differ = suffixes[1:] != suffixes[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), suffixes.shape[1])
    numbers = np.zeros((len(depths), len(order)), np.int32)
    numbers[:, order[1:]] = np.cumsum(common < depths[:, None], axis=1, dtype=np.int32)
    return numbers


def ranked(keys: np.ndarray) -> np.ndarray:
    """The rank of every key among the different ones."""
    order = np.argsort(keys)
    keys = keys[order]
    rank = np.empty(len(keys), np.uint32)
    rank[order] = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]]))
    return rank


def list_phrases():
    """Step over texts that lists their phrases."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, triggers, phrases = [], [], []
        for i, body in enumerate(binary_texts(batch, "text")):
            parts = parse(body)
            whole = np.concatenate([p.phrase_hash for p in parts])
            order = np.argsort(whole, kind="stable")
            # A phrase that a text repeats is listed twice, however often it occurs.
            third = np.concatenate([[False, False], whole[order][2:] == whole[order][:-2]])[: len(order)]
            order = order[~third]
            row.append(np.full(len(order), i))
            triggers.append(np.concatenate([p.trigger_hash for p in parts])[order])
            phrases.append(whole[order])
        return pa.RecordBatch.from_arrays(
            [batch.column("digest").take(pa.array(np.concatenate(row))), pa.array(np.concatenate(triggers).view(np.int64)),
             pa.array(np.concatenate(phrases).view(np.int64))], ["digest", "trigger", "phrase"])

    return step


def spell_phrases():
    """Step over texts that spells out the phrases which neither their trigger nor the parse decides, and one of
    each repeated phrase to compare them with."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, triggers, phrases, single, bodies = [], [], [], [], []
        known = zip(*(batch.column(c).to_pylist() for c in ("triggers", "phrases", "spelled")), strict=True)
        for i, (body, sets) in enumerate(zip(unpacked(batch, "text"), known, strict=True)):
            known_triggers, repeated, spelled = map(hash_set, sets)
            for part in parse(body):
                alone = within(part.trigger_hash, known_triggers) & ~within(part.phrase_hash, repeated)
                chosen = np.flatnonzero(alone | within(part.phrase_hash, spelled))
                row.append(np.full(len(chosen), i))
                triggers.append(part.trigger_hash[chosen])
                phrases.append(part.phrase_hash[chosen])
                single.append(alone[chosen])
                bodies += [body[a:b] for a, b in zip((part.at + part.first[chosen]).tolist(), (part.at + part.last[chosen] + LENGTH).tolist(), strict=True)]
        return pa.RecordBatch.from_arrays(
            [batch.column("digest").take(pa.array(np.concatenate(row))), pa.array(np.concatenate(triggers).view(np.int64)),
             pa.array(np.concatenate(phrases).view(np.int64)), pa.array(np.concatenate(single)), pa.array(bodies, pa.binary())],
            ["digest", "trigger", "phrase", "single", "body"])

    return step


def cut_repeats(text: str, own: list[str]):
    """Step over texts that cuts out what repeated phrases and runs of repeated strings cover."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, spans, kept = [], [], []
        bodies = unpacked(batch, text)
        known = zip(batch.column("_phrases").to_pylist(), batch.column("_runs").to_pylist(), strict=True)
        for body, (phrases, runs) in zip(bodies, known, strict=True):
            body = body or b""
            edges = np.zeros(len(body) + 1, np.int64)
            if phrases or runs:
                phrases = hash_set(phrases)
                single = hash_set([run["phrase"] for run in runs or []])
                for part in parse(body):
                    whole = within(part.phrase_hash, phrases)
                    np.add.at(edges, part.at + part.first[whole], 1)
                    np.add.at(edges, part.at + part.last[whole] + LENGTH, -1)
                    at = {int(part.phrase_hash[i].view(np.int64)): part.at + int(part.first[i]) for i in np.flatnonzero(within(part.phrase_hash, single))}
                    for run in runs or []:
                        if run["phrase"] in at:
                            edges[at[run["phrase"]] + run["first"]] += 1
                            edges[at[run["phrase"]] + run["last"] + LENGTH] -= 1
            covered = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
            turns = np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)
            spans.append([{"start": a, "stop": b} for a, b in turns.tolist()])
            sizes.append(len(body))
            kept.append(np.frombuffer(body, np.uint8)[~covered[1:-1]].tobytes())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        found = [pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())]
        plain = pa.array(bodies, pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([*(plain if name == text else batch.column(name) for name in own), *found], [*own, "n_bytes", "spans", "kept"])

    return step
