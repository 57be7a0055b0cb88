"""Token counts of whole texts, kept in a cache from one run to the next.

The cache holds one count for each content and tokenizer, both named by their
SHA-256.  A run looks up the digests of its texts, tokenises each distinct
text that is missing once, and appends what it counted.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widecell.llm.common import stored, texts

#: At most this many contents, the most frequent ones, are joined by broadcast.
FREQUENT = 10_000
_COUNTS = "content binary, n_tokens long"


def content(text: str) -> Column:
    """The text as the tokenizer sees it: null is empty, and its sign for a space is a space."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), "▁", " ")


def tokenizer_digest(model_file: str) -> str:
    """SHA-256 of the library's version and the model, so that a new one of either counts anew."""
    with open(model_file, "rb") as model:
        return hashlib.sha256(sentencepiece.__version__.encode() + b"\0" + model.read()).hexdigest()


@lru_cache(maxsize=1)
def _tokenizer(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def _cached(spark: SparkSession, path: str) -> DataFrame | None:
    """The counts at ``path``, one for each content, or None before the first run."""
    try:
        found = spark.read.schema(_COUNTS).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return None
    return found.groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))  # runs at the same time may append the same


def count_tokens(docs: DataFrame, cache: str, model_file: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text of ``docs``.

    ``cache`` is a folder on shared storage; ``model_file`` is a sentencepiece
    model that every machine has (by default the one in ``TOKENIZER_DIR``).
    A null text is an empty one.  Rows repeated under one id, or without an
    id, are counted each; other columns are ignored.
    """
    spark = docs.sparkSession
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    path = f"{cache}/tokenizer={tokenizer_digest(model_file)}"
    digest = F.unhex(F.sha2(content("text"), 256)).alias("content")

    keyed = stored(docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), digest), "text-digests")
    copies = stored(keyed.groupBy("content").count(), "text-copies")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model_file)
        for batch in batches:
            counts = pa.array([len(tokenizer.encode(text)) for text in texts(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("content").cast(pa.binary()), counts], ["content", "n_tokens"])

    # Copies collapse inside each task first, so a text that a third of all rows share moves once a task.
    distinct = docs.select(digest, content("text").alias("text")).groupBy("content").agg(F.first("text").alias("text"))
    known = _cached(spark, path)
    if known is not None:
        misses = stored(copies.join(known, "content", "left_anti").select("content"), "uncounted-texts")
        distinct = distinct.join(misses, "content", "left_semi")
    distinct.mapInArrow(encode, _COUNTS).write.mode("append").parquet(path)

    counts = _cached(spark, path)
    often = copies.where(F.col("count") * FREQUENT > keyed.count()).select("content")
    met = keyed.join(F.broadcast(counts.join(F.broadcast(often), "content")), "content", "left")
    rest = met.where(F.col("n_tokens").isNull()).drop("n_tokens").join(counts, "content")
    return met.where(F.col("n_tokens").isNotNull()).unionByName(rest).select("doc_id", "n_bytes", "n_tokens")
