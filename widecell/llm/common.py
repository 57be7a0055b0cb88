"""Pieces that several text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from widecell.session import new_work_dir


def texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[str]:
    """The batch's texts one at a time; a null text is an empty one."""
    for value in batch.column(column):
        yield value.as_py() or ""


def widened(df: DataFrame, added: str) -> StructType:
    """The schema of ``df`` with more columns, given as DDL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later uses read the files, so nothing before them runs again when an
    executor is lost, and rows numbered or sampled once stay as they were.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ids_digest(ids: Column) -> Column:
    """SHA-256, in lower-case hex, of an id array sorted as strings and joined by commas."""
    return F.sha2(F.array_join(F.array_sort(F.transform(ids, lambda x: x.cast("string"))), ","), 256)


def sampled(df: DataFrame, group: str, by: Column, size: int) -> DataFrame:
    """Up to ``size`` rows of each ``group`` that differ in ``by``, chosen by a hash of it.

    The choice depends on the values alone, so it is the same in every run
    however the rows are spread.  Counting combines inside each task, and
    what is chosen (``size`` numbers a group) is small enough to send to every task.
    """
    hashed = df.where(F.col(group).isNotNull()).withColumn("_hash", F.xxhash64(by))
    slots = hashed.groupBy(group, F.pmod("_hash", F.lit(size)).alias("_slot"))
    chosen = slots.agg(F.min("_hash").alias("_hash")).drop("_slot")
    return hashed.join(F.broadcast(chosen), [group, "_hash"]).dropDuplicates([group, "_hash"]).drop("_hash")


def matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Column ``x``, lists of equal length, with one matrix row for each list."""
    x = rows.column("x")
    return (x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def answered_by_block(
    batches: Iterator[pa.RecordBatch], index: Callable[[pa.Table, int], Any], answers: Callable[[pa.RecordBatch, Any], pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each block of vectors once and stream the queries past it.

    Rows come sorted by ``block``, ``d`` (their vector's length) and ``asked``,
    which is false for the block's vectors and true for queries.
    """
    current, parts, built = None, [], None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(int) for c in ("block", "d", "asked")], axis=1)
        edges = [0, *np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            *here, is_query = keys[start].tolist()
            if here != current:
                current, parts, built = here, [], None
            rows = batch.slice(start, end - start)
            if not is_query:
                parts.append(rows)
                continue
            if parts:
                built, parts = index(pa.Table.from_batches(parts), here[1]), []
            if built is not None:
                yield answers(rows, built)
