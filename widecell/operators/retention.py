"""What a read of the table sees: replacement order, time to live, version limits.

Stored cells carry the ``load_seq`` of the load that wrote them.  A read keeps
one cell per (row_key, family, qualifier, ts): the one from the highest load,
then the greatest value by UTF-8 bytes.  Families the table lacks are not
read, cells older than their family's TTL at the read's clock are dropped, and
per (row_key, family, qualifier) only the family's ``max_versions`` newest
timestamps stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widecell.operators.cells import CELL_COLUMNS, COORDINATES
from widecell.spec import TableSpec

CELL_KEY = ("row_key", "family", "qualifier")


def winning_cell() -> Column:
    """Orders competing cells at one coordinate: higher load, then greater value."""
    return F.struct(F.col("load_seq"), F.col("value"))


def latest_per_coordinate(cells: DataFrame) -> DataFrame:
    """One cell per coordinate and ts: the highest ``load_seq``, then the greatest value.

    A plain aggregation, so repeated cells collapse map-side before the shuffle.
    """
    return (
        cells.groupBy(*COORDINATES)
        .agg(F.max(winning_cell()).alias("_w"))
        .select(*COORDINATES, F.col("_w.value").alias("value"), F.col("_w.load_seq").alias("load_seq"))
    )


def merge_batch(existing: DataFrame, batch: DataFrame, batch_load_seq: int) -> DataFrame:
    """The stored table after adding ``batch`` as load ``batch_load_seq``.

    Other cells stay; at an equal coordinate and ts the later load wins.
    """
    batch_cells = batch.select(*CELL_COLUMNS).withColumn("load_seq", F.lit(int(batch_load_seq)).cast("long"))
    return latest_per_coordinate(existing.select(*CELL_COLUMNS, "load_seq").unionByName(batch_cells))


def ttl_condition(table: TableSpec, as_of_ms: int) -> Column:
    """True for cells of the table's families that are live at ``as_of_ms``.

    Written as an OR of per-family conditions so it reaches the Parquet scan.
    A null TTL never expires; a cell exactly at the limit stays.
    """
    cond = None
    for fam in table.families:
        c = F.col("family") == F.lit(fam.name)
        if fam.ttl_seconds is not None:
            c = c & (F.col("ts") >= F.lit(int(as_of_ms) - int(fam.ttl_seconds) * 1000))
        cond = c if cond is None else cond | c
    return cond


def family_condition(table: TableSpec) -> Column:
    return F.col("family").isin(list(table.family_names))


def expire_ttl(cells: DataFrame, table: TableSpec, as_of_ms: int) -> DataFrame:
    """Cells of the table's families still within their TTL at the clock."""
    return cells.filter(ttl_condition(table, as_of_ms))


def version_limit(table: TableSpec) -> Column:
    expr = None
    for fam in table.families:
        c = F.col("family") == F.lit(fam.name)
        expr = F.when(c, F.lit(fam.max_versions)) if expr is None else expr.when(c, F.lit(fam.max_versions))
    return expr.otherwise(F.lit(0))


def newest_versions(cells: DataFrame, table: TableSpec) -> DataFrame:
    """Visible cells: per (row_key, family, qualifier) the ``max_versions`` newest ts,
    one cell per ts by load then value.

    In families with several versions, repeats of a timestamp collapse first,
    partly before their shuffle, so a cell written very many times never
    gathers in one task.  The rank filter then lets Spark cut each group to its
    newest rows before the shuffle by cell, so neither do very many versions.
    Families with one version need only that shuffle: whatever repeats, the
    first row in replacement order is the one to keep.
    """
    most = max(f.max_versions for f in table.families)
    single = F.col("family").isin([f.name for f in table.families if f.max_versions == 1])
    rows = cells.filter(single).select(*COORDINATES, "value", "load_seq")
    if most > 1:
        rows = latest_per_coordinate(cells.filter(~single)).unionByName(rows)
    w = Window.partitionBy(*CELL_KEY).orderBy(F.col("ts").desc(), F.col("load_seq").desc(), F.col("value").desc())
    ranked = rows.withColumn("_v", F.row_number().over(w))
    return ranked.filter((F.col("_v") <= F.lit(most)) & (F.col("_v") <= version_limit(table))).drop("_v")


def retain_versions(cells: DataFrame, table: TableSpec) -> DataFrame:
    """Keep the newest ``max_versions`` timestamps per cell of the table's families."""
    return newest_versions(cells.filter(family_condition(table)), table).select(*CELL_COLUMNS)


def read_snapshot(cells: DataFrame, table: TableSpec, as_of_ms: int, keep_load_seq: bool = False) -> DataFrame:
    """The cells a read at ``as_of_ms`` returns from stored cells.

    Family and TTL filters come first and reach the scan; then the
    replacement order and the version limit apply.
    """
    live = cells.filter(ttl_condition(table, as_of_ms))
    out = newest_versions(live, table)
    cols = [*CELL_COLUMNS, "load_seq"] if keep_load_seq else list(CELL_COLUMNS)
    return out.select(*cols)
