"""A training corpus from raw documents: filter, remove copies and repeated passages, pack.

Every stage takes all documents that the one before left, as written to Parquet, and returns a
DataFrame.  All but the last return the columns of ``documents``; the last gives the token ids of every
piece of a document and its place in the training sequences, which ``packing.fill_sequences`` joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watermill.llm import near_copies, quality, repeats, toxicity
from watermill.llm.jobs import pack
from watermill.llm.texts import read, small_batches
from watermill.settings import new_run_dir


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but ``text`` under names that no operator uses."""
    return docs.select(*[F.col(f"`{name}`").alias(name if name == "text" else f"_own{i}") for i, name in enumerate(docs.columns)])


def given_back(df: DataFrame, names: list[str]) -> DataFrame:
    """The columns ``names`` that ``set_aside`` renamed, without those that an operator added."""
    return df.select(*[F.col(name if name == "text" else f"_own{i}").alias(name) for i, name in enumerate(names)])


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.good_texts(docs)


def keep_harmless(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones among them does not take for toxic."""
    small_batches(spark)
    labels = read(spark, folder, "labels", "doc_id", "toxic").withColumnRenamed("toxic", "grade")
    model = toxicity.fit_severity(toxicity.labelled_texts(docs, labels))
    return given_back(toxicity.score_toxicity(set_aside(docs), model).where("not toxic"), docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    dropped = near_copies.near_copies(docs.select("doc_id", "text")).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the passages that occur more than once; characters cut in half go too."""
    cut = repeats.remove_repeats(set_aside(docs))
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    changed = given_back(cut.withColumn("text", F.when(F.size("spans") > 0, rest).otherwise(F.col("text"))), docs.columns)
    return changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every piece of every document, with its place in training sequences."""
    small_batches(spark)
    return pack(docs.select("doc_id", "text"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("toxicity", keep_harmless),
    ("near copies", keep_one_of_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written and read again."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    path = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
