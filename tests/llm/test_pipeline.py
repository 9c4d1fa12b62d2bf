"""The whole corpus pipeline on a small table with odd rows and columns named like the operators' own."""

from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["kept", "spans", "n_bytes", "severity", "toxic", "class_id", "n_words", "_digest 1"]


def test_every_stage_keeps_the_users_columns(spark, sf0001, scratch_dir, monkeypatch):
    folder = f"{scratch_dir}/corpus"
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    # Made up for the test: a repeated row, and rows without text or id.
    odd = documents.limit(2).union(documents.limit(1).withColumn("text", F.lit(None))).union(documents.limit(1).withColumn("doc_id", F.lit(None)))
    own = F.concat(F.lit("own "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none")))
    documents.union(odd).withColumns(dict.fromkeys(CLASHING, own)).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    left = []

    def watched(stage):
        def run(spark, docs, folder):
            assert docs.columns == [*documents.columns, *CLASHING]
            assert all(docs.where(F.col(f"`{name}`") != own).count() == 0 for name in CLASHING)
            left.append(docs.count())
            return stage(spark, docs, folder)

        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(stage)) for name, stage in corpus_pipeline.STAGES])
    packed = corpus_pipeline.run(spark, folder)
    assert left == sorted(left, reverse=True) and left[-1] > 0
    assert packed.where("piece = 0").count() == left[-1]
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
