"""The whole pipeline over the shared tables: every stage takes effect and keeps the rest."""

from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir


def test_stages_take_effect(spark):
    root = data_dir("0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, sizes = docs.columns, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, root).checkpoint()
        sizes.append(docs.count())
        assert number == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
        if number == 2:
            assert docs.where(F.col("text").rlike("[a-z0-9]@[a-z0-9-]+[.][a-z]")).count() == 0
    before = spark.read.parquet(f"{root}/documents.parquet").count()
    assert 0.5 * before < sizes[1] < sizes[0] <= before and sizes[2] == sizes[1] and sizes[4] == sizes[3] > 0


def test_labels_of_toxic_documents_only_drop_nothing(spark, scratch):
    spark.range(20).selectExpr("id AS doc_id", "1 AS toxic").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.range(40).selectExpr("id AS doc_id", "concat('plain words ', id) AS text")
    assert corpus_pipeline.drop_toxic(spark, docs, scratch).count() == 40


def test_training_order_survives_storage(spark, scratch):
    root = data_dir("0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    mixed = corpus_pipeline.mix_sources(spark, docs, root)
    in_order = [r.doc_id for r in mixed.collect()]
    mixed.repartitionByRange(5, F.monotonically_increasing_id()).sortWithinPartitions(F.monotonically_increasing_id()).write.parquet(f"{scratch}/mixed")
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(f"{scratch}/mixed"), root)
    encoded.repartition(3).write.parquet(f"{scratch}/encoded")
    stored = spark.read.parquet(f"{scratch}/encoded").orderBy("position")
    assert [r.doc_id for r in stored.collect()] == in_order
