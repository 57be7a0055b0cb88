"""Preparation of a document corpus for training, one stage after another.

Each stage takes the documents that the one before it kept and works on all
of them.  Stages are written as Parquet and read again, so a lost executor
never costs more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widecell.llm import decontamination, packing, secrets, shingle_join, toxicity
from widecell.llm.common import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the severity model, learned from the labelled ones, finds not toxic.

    A document without text or without an id is judged like any other.
    Columns keep their values, whatever their names.
    """
    model = toxicity.fit_severity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    judged = toxicity.predict_severity(docs.select("text", others.alias("others")), model).where(~F.col("toxic"))
    return judged.select(*(F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id.

    Rows repeated under one id are one document, and one of them stays.  Rows
    without an id can't be told apart, so all of them stay.
    """
    known = docs.where(F.col("doc_id").isNotNull())
    first = shingle_join.near_duplicates(known).where(F.col("doc_id") == F.col("component_id"))
    kept = known.join(first.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where(F.col("doc_id").isNull())).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which benchmark items cover less than a twentieth; those without an id stay."""
    found = decontamination.find_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.where(decontamination.contaminated()).select("doc_id"), "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their text masked and ``n_chars`` counted anew."""
    masked = secrets.without_secrets(docs, secrets.fit_tagger(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The places of all documents' tokens in sequences of at most 2048."""
    return packing.pack_documents(docs, length=2048, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take ``documents`` through all stages and return the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
