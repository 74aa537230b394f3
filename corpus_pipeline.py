"""Make a training corpus from raw documents.

Toxic documents are dropped, one document of each group of near copies is kept,
personal data is removed, the sources are mixed to their target weights in
training order, and the texts are encoded. Each stage's result is stored before
the next stage reads it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.bpe import encoded_documents
from lakeload.llm.jaccard import near_duplicates
from lakeload.llm.mixing import training_order
from lakeload.llm.personal_data import sanitised
from lakeload.llm.texts import read_vocabulary
from lakeload.llm.toxicity import THRESHOLD, learn, toxicity
from lakeload.session import read_table, run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that score below the toxicity threshold, by a model of the labelled ones.

    All documents, if the labels do not suffice for a model.
    """
    model = learn(docs, read_table(spark, sf_dir, "labels"))
    if not model.is_fitted:
        return docs
    return docs.where(toxicity(F.col("text"), model) < THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group that shares 80 % of its five-word runs."""
    groups = near_duplicates(docs, width=5, percent=80)
    return docs.join(groups.where(F.col("component_id") < F.col("doc_id")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with marks in place of personal data."""
    return sanitised(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The copies of documents that the mix takes, in training order."""
    return training_order(docs)


def stored_position(docs: DataFrame) -> Column:
    """A number that ascends in the order in which the rows of ``docs`` were written.

    Spark numbers the files that it writes, and reads them in any order. Rows that
    come from no file are numbered as they stand.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return F.monotonically_increasing_id()
    file = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long")
    return F.shiftleft(F.coalesce(file, F.lit(0)), 36) + F.col("_metadata.row_index")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids and the text decoded from them, with the vocabulary in the folder TOKENIZER_DIR.

    ``position`` ascends in training order.
    """
    placed = docs.select(stored_position(docs).alias("position"), "doc_id", "text")
    return encoded_documents(placed, read_vocabulary(None, "word_bpe_49k.json"), keep=("position",))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", remove_personal_data),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the raw documents; each result is stored in the cluster's shared folder.

    Order the corpus by ``position`` to read it in training order.
    """
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
