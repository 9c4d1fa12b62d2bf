"""Spelling variants: frequent words that differ by one letter, grouped under the most frequent form.

Of two words with one error between them, either the front half or the back half is the same in both.
Words therefore meet by their halves: every task indexes the words of some halves in both directions,
matches each query's half exactly and extends the match over the other half, allowing one error.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watermill.llm.fm_index import FmIndex
from watermill.llm.texts import texts, written
from watermill.settings import materialize

LETTERS = "[A-Za-zÀ-ÿ]+"
# Different words that a task counts before it hands on what it has.
COUNTED = 300_000
# Words in one index, and words of one half that are indexed together.
INDEXED = 100_000


def lower(text: str) -> str:
    """``text`` with A to Z in lower case; other letters stay."""
    return text.encode().lower().decode()


def count_words(df: DataFrame, text: str = "text") -> DataFrame:
    """Every word of the texts, a run of Latin letters up to U+00FF in lower case, with its number of occurrences ``n``."""
    find = re.compile(LETTERS).findall

    def listed(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches):
        counts: Counter = Counter()
        for batch in batches:
            for body in texts(batch, text):
                counts.update(find(lower(body)))
                if len(counts) > COUNTED:
                    yield listed(counts)
                    counts = Counter()
        yield listed(counts)

    return df.select(text).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs ``a`` < ``b`` of ``words`` (distinct, with ``n``) that one inserted, deleted or replaced letter parts.

    The longer word of a pair looks for the shorter one, and either looks for the other if they are equally long.
    A half that very many words share is indexed in several blocks, and its queries go to each of them.
    """
    size, half = F.char_length("word"), F.floor(F.char_length("word") / 2).cast("int")
    half_of_longer = F.floor((size + 1) / 2).cast("int")

    def meeting(front: bool, letters, query: bool):
        found = F.substring("word", F.lit(1), letters) if front else F.substring("word", size - letters + 1, letters)
        return F.struct(F.lit(front).alias("front"), found.alias("half"), F.lit(query).alias("query"))

    # An indexed word expects queries of its own length and of one letter more.
    met = F.array_distinct(F.array(
        meeting(True, half, True), meeting(False, size - half, True), meeting(True, half, False), meeting(True, half_of_longer, False),
        meeting(False, size - half, False), meeting(False, size + 1 - half_of_longer, False)))
    entries = words.select("word", "n", F.inline(met))
    indexed = entries.where("not query")
    crowded = indexed.groupBy("front", "half").count().where(F.col("count") > INDEXED).select(
        "front", "half", F.ceil(F.col("count") / INDEXED).cast("int").alias("blocks"))
    tasks = -(-indexed.count() // INDEXED)
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.array(F.pmod(F.xxhash64("word"), blocks).cast("int"))
    dealt = (entries.join(crowded, ["front", "half"], "left")
             .withColumn("block", F.explode(F.when(F.col("query"), F.sequence(F.lit(0), blocks - 1)).otherwise(own)))
             .withColumn("task", F.pmod(F.xxhash64("half", "block"), F.lit(tasks))))
    found = dealt.select("front", "task", "word", "n", "query").groupBy("front", "task").applyInPandas(search, "a string, a_n bigint, b string, b_n bigint")
    return found.distinct()


def search(rows: pd.DataFrame) -> pd.DataFrame:
    """The near pairs among the queries and the indexed words of one task."""
    front = bool(rows["front"].iloc[0])

    def turned(word: str) -> str:
        return word[::-1] if front else word

    n_of = dict(zip(rows["word"].map(turned), rows["n"], strict=True))
    words = sorted({turned(word) for word in rows["word"][~rows["query"]]})
    queries = pd.Series(sorted({turned(word) for word in rows["word"][rows["query"]]}), dtype=object)
    index, found = FmIndex(words), []
    for size, some in queries.groupby(queries.str.len()):
        some = some.tolist()
        codes = np.frombuffer("".join(some).encode("utf-32-le"), "<u4").reshape(len(some), size)
        exact = size // 2 if front else size - size // 2
        found += [(some[i], words[j]) for i, j in zip(*index.one_error(codes, exact), strict=True)]
    pairs = {tuple(sorted((turned(a), turned(b)))) for a, b in found}
    return pd.DataFrame([(a, n_of[turned(a)], b, n_of[turned(b)]) for a, b in pairs], columns=["a", "a_n", "b", "b_n"])


def spelling_variants(df: DataFrame, text: str = "text", letters: int = 5, occurrences: int = 3, ratio: int = 2) -> DataFrame:
    """The words of all texts with at least ``letters`` letters and ``occurrences``, and the form each is a variant of.

    Two words are near if exactly one inserted, deleted or replaced letter parts them.  A word's ``form`` is its
    near word of largest ``n`` (of equal ones the first in code-point order), if that is at least ``ratio`` times
    its own; else null.  ``root`` is where the forms lead to, the word itself if it has none, ``n_near`` the
    number of near words and ``form_n`` the ``n`` of the form.  Null and empty texts have no words, repeated texts
    count as often as they occur, and other columns of ``df`` take no part.
    """
    frequent = (F.col("n") >= occurrences) & (F.char_length("word") >= letters)
    words = written(count_words(df, text).where(frequent), "words")
    pairs = written(near_pairs(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("word")).alias("near")).union(
        pairs.select("b", F.struct((-F.col("a_n")).alias("n"), F.col("a").alias("word"))))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    is_form = -F.col("near.n") >= ratio * F.col("n")
    judged = written(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("near.word")).alias("form"),
        F.when(is_form, -F.col("near.n")).alias("form_n")), "judged-words")
    roots = last_forms(judged.where("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(links: DataFrame) -> DataFrame:
    """``word`` and the last ``root`` that its chain of links leads to.  Every round doubles the steps taken."""
    while True:
        following = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = materialize(links.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return links
