"""The text operators applied to a folder of input tables.

Every function takes ``(spark, folder)``, where ``folder`` holds the tables
as ``<name>.parquet``, and returns a DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widecell.llm import (
    decontamination, language_id, packing, repeated_bytes, repeated_units, secrets, shingle_join, token_counts as counting, toxicity,
    vector_search, web_archive,
)
from widecell.llm.common import ids_digest
from widecell.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them.

    ``held_out`` marks the fifth that taught nothing, for measuring accuracy.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    dictionaries = language_id.language_dictionaries(docs.where(~held_out).select("text", "lang"))
    found = language_id.identify_language(docs.select("doc_id", "text"), dictionaries)
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("closest_lang").alias("lang_pred"), F.col("margin").alias("score"),
        "lang_id",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines and sentences that an earlier one has."""
    found = repeated_units.remove_repeated_units(_table(spark, folder, "documents"))
    return found.select("doc_id", F.size("removed").cast("long").alias("n_removed"), "removed", "text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), length=2048, end_id=0)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies inside 13-word windows of benchmark items."""
    found = decontamination.find_benchmark_text(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        ids_digest(F.col("items")).alias("items_sha256"), decontamination.contaminated().alias("contaminated"), "spans",
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity of every document, learned from the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_severity(docs, _table(spark, folder, "labels"))
    return toxicity.predict_severity(docs.select("doc_id", "text"), model).drop("text")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th vector, the five others of highest inner product, components in 256ths."""
    vectors = vector_search.quantised(_table(spark, folder, "embeddings"), "vec_id", "embedding", 256)
    found = vector_search.top_inner_products(vectors, vectors.where("id % 50 = 0"), k=5)
    return found.withColumnRenamed("id", "vec_id")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts of the known forms, their digest, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.fit_tagger(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "tagged")
    return found.select(
        "doc_id", of("assign"), of("access"), of("hex"), F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), of("tagged"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC archives and read back."""
    archive = new_work_dir(spark, "web-archive")
    web_archive.write_archive(_table(spark, folder, "pages"), archive)
    return web_archive.read_archive(spark, archive)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return shingle_join.near_duplicates(_table(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    found = repeated_bytes.remove_repeated_strings(_table(spark, folder, "documents"), length=200)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096; the cache starts empty."""
    counts = counting.count_tokens(_table(spark, folder, "documents"), new_work_dir(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
