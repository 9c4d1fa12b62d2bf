"""Document probability under a subword lattice, beside a plain word-count baseline.

The pieces of an existing subword vocabulary, weighted by how often the training texts use them, may
be joined in any way that gives the text, and the chances of all its segmentations add up.  No piece
reaches over the start of a word, so a text's chance is the product of those of its words and its end.

Counts cover the whole corpus.  Frequent words reach every task as a table of bounded size; rare
ones are looked up by a join on the word, once for each document part that holds them.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watermill.llm.texts import binary_texts, map_batches, small_batches
from watermill.settings import materialize

# Words with a place in the table that every task holds, and how long such a word may be.
FREQUENT_WORDS, FREQUENT_BYTES = 150_000, 64
# Different words counted in a task before it hands them on.
COUNTED_WORDS = 200_000
# The word that stands for the end of a text; no text holds it, since words have no white space.
END = b"\n"
WORD_START = "▁"


class Lattice:
    """Probability of a word's spelling over all its segmentations into the pieces of a vocabulary.

    ``end`` is the chance of a word's end; in a text the start of the next word marks it at no cost.
    """

    def __init__(self, chances: dict[str, float], end: float = 1.0) -> None:
        self._log = {piece: math.log(chance) for piece, chance in chances.items()}
        self._longest = max(map(len, self._log), default=1)
        self._end = math.log(end)
        self._byte = [self._log.get(f"<0x{byte:02X}>", -20.0) for byte in range(256)]

    def log_probability(self, word: bytes) -> float:
        """Natural logarithm; ``forward[i]`` sums over the ways to spell the first ``i`` characters."""
        text = WORD_START + word.decode("utf-8", "replace")
        forward, get = [0.0], self._log.get
        for end in range(1, len(text) + 1):
            ways = [forward[start] + chance for start in range(max(0, end - self._longest), end)
                    if (chance := get(text[start:end])) is not None]
            ways.append(forward[-1] + sum(map(self._byte.__getitem__, text[end - 1].encode())))
            most = max(ways)
            forward.append(most + math.log(sum([math.exp(way - most) for way in ways])))
        return forward[-1] + self._end


def count_words(df: DataFrame, training: str, text: str) -> DataFrame:
    """Every different ``word`` of the texts, ends included, with its count ``n`` in those marked as training."""

    def count(batches):
        counts: Counter = Counter()
        for batch in batches:
            for words, learn in zip(binary_texts(batch, text), batch.column(training).to_pylist(), strict=True):
                split = words.lower().split()
                if learn:
                    counts.update(split)
                    counts[END] += 1
                else:
                    for word in split:
                        counts.setdefault(word, 0)
            if len(counts) > COUNTED_WORDS:
                yield table(counts)
                counts = Counter()
        yield table(counts)

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return df.select(text, training).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def piece_chances(words: DataFrame, model: bytes) -> tuple[dict[str, float], float]:
    """The chance of each piece of a sentencepiece vocabulary, and of a text's end, in the training texts."""

    def count(batches):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            counts = np.zeros(pieces.get_piece_size(), np.int64)
            split = pieces.encode([word.decode("utf-8", "replace") for word in batch.column("word").to_pylist()], num_threads=1)
            times = np.repeat(batch.column("n").to_numpy(), [len(word) for word in split])
            np.add.at(counts, np.array([piece for word in split for piece in word], np.int64), times)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["piece", "n"])

    import sentencepiece

    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    is_end = F.col("word") == F.lit(END)
    seen = words.where((F.col("n") > 0) & ~is_end)
    counts = dict(seen.mapInArrow(count, "piece bigint, n bigint").groupBy("piece").agg(F.sum("n")).collect())  # a row for each piece at most
    ends = words.where(is_end).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    size = vocabulary.get_piece_size()
    total = sum(counts.values()) + ends + 0.5 * (size + 1)
    return {vocabulary.id_to_piece(i): (counts.get(i, 0) + 0.5) / total for i in range(size)}, (ends + 0.5) / total


def score_texts(df: DataFrame, training: Column, model: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score every whole text with counts learned from the rows for which ``training`` holds.

    Returns ``key``, ``training``, ``n_tokens`` (words, lower case in ASCII, and one end),
    ``n_known`` (those with a training count), ``train_tokens``, ``base_score`` (add-half word
    counts) and ``score`` (the lattice model), both as log10 of the text's probability.  ``model``
    is the content of a sentencepiece file.  A null or empty text is its end alone; repeated rows
    are scored each; a null ``training`` counts as false.
    """
    small_batches(df.sparkSession)
    rows = df.select(F.col(key).alias("key"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text"))
    words = materialize(count_words(rows, "training", "text"))
    seen = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = int(seen[0]), int(seen[1])
    chances, end = piece_chances(words, model)

    def score(batches):
        lattice = Lattice(chances)
        for batch in batches:
            found, counts = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            full = np.array([math.log(end) if word == END else lattice.log_probability(word) for word in found]) / math.log(10)
            base = np.log10((counts + 0.5) / (total + 0.5 * (kinds + 1)))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(base), pa.array(full)], ["word", "n", "base", "full"])

    scored = materialize(words.mapInArrow(score, "word binary, n bigint, base double, full double"))
    short = scored.where((F.octet_length("word") <= FREQUENT_BYTES) & (F.col("n") > 0))
    frequent = {row.word: (row.base, row.full) for row in short.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()}
    frequent.setdefault(END, (0.0, 0.0) if total else tuple(scored.where(F.col("word") == F.lit(END)).select("base", "full").first() or (0.0, 0.0)))
    numbers = {bytes(word): i for i, word in enumerate(frequent)}
    values = np.array(list(frequent.values()))
    shared = df.sparkSession.sparkContext.broadcast((numbers, values))  # bounded by FREQUENT_WORDS

    def make():
        numbers, values = shared.value

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            sums, sizes, rare = [], [], []
            for body in binary_texts(batch, "text"):
                split = [*body.lower().split(), END]
                places = np.array([numbers.get(word, -1) for word in split])
                sums.append(values[places[places >= 0]].sum(axis=0))
                sizes.append(len(split))
                rare.append([split[i] for i in np.flatnonzero(places < 0)])
            base, full = np.array(sums).reshape(-1, 2).T
            return pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("training"), pa.array(sizes, pa.int64()), pa.array(base), pa.array(full), pa.array(rare, pa.list_(pa.binary()))],
                ["key", "training", "n_tokens", "base", "full", "rare"])

        return step

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, training boolean, n_tokens bigint, base double, full double, rare array<binary>"
    texts = materialize(map_batches(rows, make, schema).withColumn("row", F.monotonically_increasing_id()))
    looked_up = (texts.select("row", F.explode("rare").alias("word")).join(scored, "word").groupBy("row")
                 .agg(F.sum("base").alias("rare_base"), F.sum("full").alias("rare_full"), F.count_if(F.col("n") == 0).alias("unknown")))
    none = F.lit(0)
    return texts.drop("rare").join(looked_up, "row", "left").select(
        F.col("key").alias(key), "training", "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", none)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("rare_base", none)).alias("base_score"),
        (F.col("full") + F.coalesce("rare_full", none)).alias("score"))
