"""Writing cells as sorted files, staging batches and setting records aside.

A file layout is Parquet partitioned by ``family/region/bucket``: every file
slot is one folder, and each file in it holds cells in stored order (row key
and qualifier ascending by UTF-8 bytes, timestamp descending).  Keys,
qualifiers and values are written as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widecell.functions.columns import from_utf8, utf8
from widecell.operators.layout import cluster_by_range, cluster_by_slot, sort_in_place

SLOT_COLUMNS = ("family", "region", "bucket")
STORED_COLUMNS = ("row_key", "qualifier", "ts", "value")


@contextmanager
def _conf(spark: SparkSession, key: str, value: str):
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def persist_sized(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER) -> DataFrame:
    """Persist ``df`` in partitions that follow its size.

    Spark otherwise keeps every shuffle partition of a persisted frame, so a
    small load would run hundreds of nearly empty tasks and write as many files.
    """
    with _conf(df.sparkSession, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"):
        return df.persist(level)


def write_sorted_files(
    cells: DataFrame,
    path: str,
    compression: str | Mapping[str, str] = "snappy",
    mode: str = "errorifexists",
    group: str | None = None,
    extra: tuple[str, ...] = (),
    whole_slots: bool = False,
    placed: bool = False,
) -> str:
    """Write cells with ``family``, ``region`` and ``bucket`` as sorted Parquet files.

    Rows of every file follow the stored order.  A large slot becomes several
    files, each a range of it; with ``whole_slots`` every slot is one file,
    written by one task, for jobs that fix their number of files.  The writer's
    own sort on partition columns is turned off for the write, since it would
    discard the order within files.  ``compression`` is one codec, or one for each
    family (Snappy for families it lacks); a write has one codec, so families
    are then written codec by codec from cells computed once.  With ``group`` the files of several
    batches are written at once, one top folder per group value.  ``extra``
    names further columns to store as they are.

    ``placed`` says that tasks already hold ranges of ``group`` and row key and
    that the cells are cheap to compute again (from persisted records): they
    are then sorted where they are, without a shuffle.  A slot's files hold ranges of keys,
    and only the cells of one key at the end of a range can be in two of them.
    """
    codecs = compression if isinstance(compression, Mapping) else {}
    first, *others = sorted({*codecs.values()} or {compression}, key=lambda codec: codec != "snappy")
    lay = sort_in_place if placed else cluster_by_slot if whole_slots else cluster_by_range
    if not others:
        _write(cells, path, first, mode, group, extra, lay)
        return path
    if not placed:
        cells = persist_sized(cells, StorageLevel.DISK_ONLY)
    try:
        apart = [f for f, codec in codecs.items() if codec != first]
        _write(cells.filter(~F.col("family").isin(apart)), path, first, mode, group, extra, lay)
        for other in others:
            own = [f for f in apart if codecs[f] == other]
            _write(cells.filter(F.col("family").isin(own)), path, other, "append", group, extra, lay)
    finally:
        if not placed:
            cells.unpersist()
    return path


def _write(cells: DataFrame, path: str, codec: str, mode: str, group: str | None, extra: tuple[str, ...],
           lay: Callable[[DataFrame, str | None], DataFrame]) -> None:
    parts = ([group] if group else []) + list(SLOT_COLUMNS)
    laid = lay(cells, group).select(
        *parts,
        utf8(F.col("row_key")).alias("row_key"),
        utf8(F.col("qualifier")).alias("qualifier"),
        F.col("ts").cast("long").alias("ts"),
        utf8(F.col("value")).alias("value"),
        *extra,
    )
    with _conf(cells.sparkSession, "spark.sql.optimizer.plannedWrite.enabled", "false"):
        laid.write.mode(mode).option("compression", codec.lower()).partitionBy(*parts).parquet(path)


def read_sorted_files(spark: SparkSession, path: str, with_position: bool = False) -> DataFrame:
    """Cells of a sorted file layout, decoded, with slot columns from the folders.

    With ``with_position`` each row also gets ``file`` (its file name) and
    ``position`` (its 0-based row index in that file).
    """
    df = (
        spark.read.option("basePath", path)
        .schema("row_key binary, qualifier binary, ts bigint, value binary, family string, region int, bucket int")
        .parquet(path)
    )
    cols = [
        "family",
        "region",
        "bucket",
        from_utf8(F.col("row_key")).alias("row_key"),
        from_utf8(F.col("qualifier")).alias("qualifier"),
        "ts",
        from_utf8(F.col("value")).alias("value"),
    ]
    if with_position:
        cols += [
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.row_index").cast("long").alias("position"),
        ]
    return df.select(*cols)


def write_quarantine(records: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write set-aside records, with their file and reason, for later inspection."""
    records.write.mode(mode).partitionBy("reason").parquet(path)
    return path
