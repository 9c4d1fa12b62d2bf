"""Corpus jobs on the tables ``documents``, ``pages``, ``labels`` and ``embeddings`` of a folder.

Each job applies one operator of this package, with its usual settings, to a whole table.
``vocabularies`` is the folder of the tokenizer files; by default the one that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watermill.llm import bpe, byte_pairs, likelihood, near_copies, packing, quality, repeats, toxicity, token_files, urls, vectors, whitening
from watermill.llm.texts import read
from watermill.llm.tokens import vocabulary_text
from watermill.settings import new_run_dir
from watermill.sources.tables import table

WORD_VOCABULARY, BYTE_VOCABULARY, PIECE_VOCABULARY = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"
MANY_LANGUAGES_RANKS = "byte_bpe_multi_50k.tiktoken"
# Ids that close a document in token files and in packed sequences.
FILE_END, SEQUENCE_END = 2, 1


def encode_documents(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Encode and decode every document by merging byte pairs; digests of the ids and of the decoded text."""
    coded = bpe.encode_decode(read(spark, folder, "documents", "doc_id", "text"), vocabulary_text(WORD_VOCABULARY, vocabularies))
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL: by rule, else by how much it resembles allowed and blocked ones."""
    pages = urls.with_rule(read(spark, folder, "pages", "page_id", "url"))
    model = urls.fit_urls(pages, F.col("rule_verdict") == "allow")
    return urls.judge_urls(pages, model).select("page_id", "host", "path", "rule", "verdict", "ratio")


def score_documents(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Log-probability of every document; one in five, by a checksum of the id, is held out from learning."""
    with open(os.path.join(vocabularies or os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY), "rb") as file:
        model = file.read()
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))
    scored = likelihood.score_texts(read(spark, folder, "documents", "doc_id", "text"), fold != 1, model)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def write_token_files(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Write all documents as token files in a new folder, read them back and list every document's place."""
    path = new_run_dir(spark, "token-files")
    documents = read(spark, folder, "documents", "doc_id", "text")
    token_files.write_tokens(documents, path, vocabulary_text(BYTE_VOCABULARY, vocabularies), FILE_END)
    return token_files.read_tokens(spark, path)


def pack_documents(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Pack all documents into training sequences; one row for each piece of a document, with its place."""
    return pack(read(spark, folder, "documents", "doc_id", "text"), vocabularies, with_ids=False)


def pack(documents: DataFrame, vocabularies: str | None = None, with_ids: bool = True) -> DataFrame:
    """The pieces of ``documents`` with their places in training sequences, and their token ids unless only places are asked for."""
    pieces = packing.cut_tokens(documents, vocabulary_text(WORD_VOCABULARY, vocabularies), SEQUENCE_END)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack(pieces if with_ids else pieces.drop("ids"))


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to, and the one document of it that is kept."""
    return near_copies.near_copies(read(spark, folder, "documents", "doc_id", "text"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and judge it by the quality rules."""
    judged = quality.judge(read(spark, folder, "documents", "doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages that occur more than once in the corpus out of every document; digests of what is left."""
    cut = repeats.remove_repeats(read(spark, folder, "documents", "doc_id", "text"))
    return cut.select("doc_id", "n_bytes", F.expr("aggregate(spans, 0L, (n, span) -> n + span.stop - span.start)").alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def grade_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity of every document, by a model fitted on the labelled ones."""
    documents = read(spark, folder, "documents", "doc_id", "text")
    return toxicity.score_toxicity(documents, toxicity_model(spark, folder)).select("doc_id", "severity", "toxic")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.OrdinalModel:
    """The model fitted on the labelled documents of ``folder``."""
    labels = read(spark, folder, "labels", "doc_id", "toxic").withColumnRenamed("toxic", "grade")
    return toxicity.fit_severity(toxicity.labelled_texts(read(spark, folder, "documents", "doc_id", "text"), labels))


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-equal embeddings that share a label."""
    return vectors.near_vectors(read(spark, folder, "embeddings", "vec_id", "embedding", "label"))


def encode_bytes(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Encode and decode every document at byte level by DuckDB queries; digests of the ids and of the decoded bytes."""
    coded = byte_pairs.encode_decode(read(spark, folder, "documents", "doc_id", "text"), vocabulary_text(MANY_LANGUAGES_RANKS, vocabularies))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's coordinates on the 16 leading principal components, scaled to variance one."""
    return whitening.whiten(table(spark, folder, "embeddings", ("vec_id", "embedding")))
