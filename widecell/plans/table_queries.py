"""Queries over the stored table: layout, reads at a clock, and table reports.

The table is ``user_scores``; its stored cells carry the ``load_seq`` of the
load that wrote them.  Reads follow :mod:`widecell.operators.retention`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widecell.functions.columns import region_of, utf8_length
from widecell.operators import layout, retention
from widecell.operators.cells import CELL_COLUMNS, COORDINATES, group_wide_rows
from widecell.plans.catalog import Catalog
from widecell.spec import files_to_buckets
from widecell.functions.frames import rows_frame

TABLE = "user_scores"
# Reads below use 2024-03-08 00:00:00 UTC as their clock.
READ_AS_OF_MS = 1709856000000
HOT_ROW_KEY = "1100000000000000007"


def _table(cat: Catalog, name: str = TABLE):
    return cat.table_spec(name)


def snapshot(cat: Catalog, as_of_ms: int = READ_AS_OF_MS, cells: DataFrame | None = None, keep_load_seq=False) -> DataFrame:
    table = _table(cat)
    stored = cat.table_cells if cells is None else cells
    return retention.read_snapshot(stored, table, as_of_ms, keep_load_seq=keep_load_seq)


# -- layout -----------------------------------------------------------------


def assign_region(spark: SparkSession, folder: str) -> DataFrame:
    """Region of every distinct stored row key under the table's start keys."""
    cat = Catalog(spark, folder)
    keys = cat.table_cells.select("row_key").distinct()
    return layout.assign_region(keys, _table(cat).start_keys)


def assign_bucket(spark: SparkSession, folder: str, files=(1, 3, 100)) -> DataFrame:
    """File slot of every distinct stored row key for 1, 3 and 100 files per region."""
    cat = Catalog(spark, folder)
    keys = cat.table_cells.select("row_key").distinct()
    from widecell.functions.columns import bucket_of

    per_f = keys.select("row_key", F.explode(F.array(*[F.lit(int(f)) for f in files])).alias("files_per_region"))
    bucket = None
    for f in files:
        b = bucket_of(F.col("row_key"), files_to_buckets(f))
        cond = F.col("files_per_region") == F.lit(int(f))
        bucket = F.when(cond, b) if bucket is None else bucket.when(cond, b)
    return per_f.select("row_key", F.col("files_per_region").cast("int"), bucket.cast("int").alias("bucket"))


def _laid_out(cat: Catalog, files_by_family=None) -> DataFrame:
    table = _table(cat)
    files = files_by_family or {f: (3 if f == "seen" else 1) for f in table.family_names}
    cells = cat.table_cells.filter(retention.family_condition(table)).drop("load_seq")
    cells = layout.assign_region(cells, table.start_keys)
    return layout.assign_bucket(cells, files)


def sort_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored cell's place in its file slot (3 slots per region for ``seen``)."""
    laid = _laid_out(Catalog(spark, folder))
    return layout.sort_cells(laid).select(
        "family", "region", "bucket", "row_key", "qualifier", "ts", "value", "position"
    )


def derive_start_keys(spark: SparkSession, folder: str, regions: int = 8) -> DataFrame:
    """Eight start keys that split the distinct stored row keys evenly."""
    cat = Catalog(spark, folder)
    keys = layout.derive_start_keys(cat.table_cells, regions)
    return layout.start_keys_frame(spark, keys)


def plan_region_splits(spark: SparkSession, folder: str, parts: int = 20) -> DataFrame:
    """Start keys after splitting every region above 1/20 of all cells."""
    cat = Catalog(spark, folder)
    cells = cat.table_cells.select("row_key")
    limit = math.ceil(cells.count() / parts)
    return layout.plan_region_splits(cells, _table(cat).start_keys, limit)


def region_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cells, distinct keys, bytes and share per family and region, empty regions included."""
    cat = Catalog(spark, folder)
    table = _table(cat)
    cells = cat.table_cells.filter(retention.family_condition(table))
    cells = layout.assign_region(cells, table.start_keys)
    size = utf8_length(F.col("row_key")) + utf8_length(F.col("qualifier")) + utf8_length(F.col("value")) + F.lit(8)
    agg = cells.groupBy("family", "region").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_distinct("row_key").alias("row_keys"),
        F.sum(size).alias("bytes"),
    )
    grid = rows_frame(spark, 
        [(f, r, k) for f in table.family_names for r, k in enumerate(table.start_keys)],
        "family string, region int, start_key string",
    )
    out = grid.join(agg, ["family", "region"], "left").select(
        "family",
        "region",
        "start_key",
        F.coalesce("cells", F.lit(0)).cast("long").alias("cells"),
        F.coalesce("row_keys", F.lit(0)).cast("long").alias("row_keys"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
    )
    total = F.sum("cells").over(Window.partitionBy("family"))
    return out.withColumn("share", F.when(total > 0, F.col("cells") / total).otherwise(F.lit(0.0)).cast("double"))


def verify_staged_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged file: size, key span, whether it is sorted, current regions crossed.

    A file's rows are taken in their physical order in the staged data.  Each
    row is numbered within its file (spread over tasks, however large the
    file), meets its predecessor through an equi-join on (file, number - 1),
    and the per-file figures are partial aggregations.
    """
    cat = Catalog(spark, folder)
    table = _table(cat)
    file_key = ["batch", "family", "region", "bucket"]
    staged = cat.staged_cells.select(
        *file_key, "row_key", "qualifier", "ts",
        F.col("_metadata.file_path").alias("_f"), F.col("_metadata.row_index").alias("_i"),
    )
    numbered = layout.number_within(staged, file_key, [F.col("_f"), F.col("_i")]).drop("_f", "_i")
    previous = numbered.select(
        *file_key,
        (F.col("index") + 1).alias("index"),
        F.col("row_key").alias("_pk"),
        F.col("qualifier").alias("_pq"),
        F.col("ts").alias("_pt"),
    )
    paired = numbered.join(previous, [*file_key, "index"], "left")
    in_order = (
        F.col("_pk").isNull()
        | (F.col("_pk") < F.col("row_key"))
        | ((F.col("_pk") == F.col("row_key")) & (F.col("_pq") < F.col("qualifier")))
        | ((F.col("_pk") == F.col("row_key")) & (F.col("_pq") == F.col("qualifier")) & (F.col("_pt") >= F.col("ts")))
    )
    return paired.groupBy(*file_key).agg(
        F.count(F.lit(1)).alias("cells"),
        F.min_by("row_key", "index").alias("first_key"),
        F.max_by("row_key", "index").alias("last_key"),
        F.bool_and(in_order).alias("sorted"),
        F.count_distinct(region_of(F.col("row_key"), table.start_keys)).cast("int").alias("regions_spanned"),
    )


# -- reads -------------------------------------------------------------------


def read_table_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The table's visible cells at 2024-03-08 00:00 UTC."""
    return snapshot(Catalog(spark, folder))


def read_table_at_load(spark: SparkSession, folder: str, load_seq: int = 40) -> DataFrame:
    """The table as it read right after load 40 was published, at that load's time."""
    cat = Catalog(spark, folder)
    row = cat.load_runs.filter(F.col("load_seq") == load_seq).select("load_ts").limit(2).collect()
    if len(row) != 1:
        raise ValueError(f"load {load_seq} is not in the run log exactly once")
    cells = cat.table_cells.filter(F.col("load_seq") <= load_seq)
    return snapshot(cat, int(row[0]["load_ts"]), cells)


def expire_ttl(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cells of the table's families still within their TTL; repeats kept."""
    cat = Catalog(spark, folder)
    return retention.expire_ttl(cat.table_cells, _table(cat), READ_AS_OF_MS).select(*CELL_COLUMNS, "load_seq")


def retain_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The newest ``max_versions`` timestamps of every cell; no TTL applies."""
    cat = Catalog(spark, folder)
    return retention.retain_versions(cat.table_cells, _table(cat))


def key_range_scan(spark: SparkSession, folder: str, family="cf", start="2", stop="4") -> DataFrame:
    """Visible ``cf`` cells with start <= row key < stop; the range reaches the scan."""
    cat = Catalog(spark, folder)
    cells = cat.table_cells.filter(
        (F.col("family") == family) & (F.col("row_key") >= F.lit(start)) & (F.col("row_key") < F.lit(stop))
    )
    return snapshot(cat, cells=cells).select("row_key", "qualifier", "ts", "value")


def hot_row_keys(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The 20 row keys with the most visible cells, with their family counts."""
    cat = Catalog(spark, folder)
    per_key = snapshot(cat).groupBy("row_key").agg(
        F.count(F.lit(1)).alias("cells"), F.count_distinct("family").cast("int").alias("families")
    )
    top_keys = per_key.orderBy(F.col("cells").desc(), F.col("row_key").asc()).limit(top)
    w = Window.orderBy(F.col("cells").desc(), F.col("row_key").asc())
    return top_keys.select(F.row_number().over(w).cast("int").alias("rank"), "row_key", "cells", "families")


def export_wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The visible table as nested rows, cells in table order (ts descending)."""
    return group_wide_rows(snapshot(Catalog(spark, folder)), order="table")


def row_history(spark: SparkSession, folder: str, key: str = HOT_ROW_KEY) -> DataFrame:
    """Every stored version of one row key, its writing load and whether reads see it."""
    cat = Catalog(spark, folder)
    cells = cat.table_cells.filter(F.col("row_key") == key)
    stored = retention.latest_per_coordinate(cells)
    visible = snapshot(cat, cells=cells).select(*COORDINATES, F.lit(True).alias("visible"))
    return stored.join(visible, list(COORDINATES), "left").select(
        "family", "qualifier", "ts", "value", "load_seq", F.coalesce("visible", F.lit(False)).alias("visible")
    )


def retention_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per family: stored, expired, version-hidden and visible cells.

    Per cell only counts are needed (visible = min(live versions, limit)), so
    this is two aggregations and never ranks a cell's versions.
    """
    cat = Catalog(spark, folder)
    table = _table(cat)
    coords = cat.table_cells.select(*COORDINATES).distinct()
    live = retention.ttl_condition(table, READ_AS_OF_MS)
    known = retention.family_condition(table)
    per_cell = coords.groupBy("row_key", "family", "qualifier").agg(
        F.count(F.lit(1)).alias("stored"),
        F.count(F.when(known & ~live, 1)).alias("expired"),
        F.count(F.when(known & live, 1)).alias("live"),
    )
    limit = retention.version_limit(table)
    per_cell = per_cell.withColumn("visible", F.least(F.col("live"), limit))
    out = per_cell.groupBy("family").agg(
        F.sum("stored").alias("stored"),
        F.sum("expired").alias("expired"),
        F.sum(F.col("live") - F.col("visible")).alias("hidden"),
        F.sum("visible").alias("visible"),
    )
    fam_known = F.col("family").isin(list(table.family_names))
    return out.select(
        "family",
        F.col("stored").cast("long"),
        *[F.when(fam_known, F.col(c)).cast("long").alias(c) for c in ("expired", "hidden", "visible")],
    )


def version_depth_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per family, how many cells hold each number of distinct timestamps."""
    cat = Catalog(spark, folder)
    per_cell = (
        cat.table_cells.select(*COORDINATES).distinct()
        .groupBy("row_key", "family", "qualifier").agg(F.count(F.lit(1)).alias("versions"))
    )
    return per_cell.groupBy("family", "versions").agg(F.count(F.lit(1)).alias("coordinates")).select(
        "family", F.col("versions").cast("long"), F.col("coordinates").cast("long")
    )


def earliest_staged_batch(cat: Catalog) -> tuple[str, int]:
    """The staged path of the earliest unpublished staged run, and the next load number."""
    runs = cat.load_runs
    first = runs.filter(F.col("status") == "staged").orderBy("as_of", "run_id").select("staged_path").limit(1).collect()
    if not first:
        raise ValueError("no staged run to load")
    top = runs.agg(F.max("load_seq")).first()[0] or 0
    return first[0]["staged_path"], int(top) + 1


def merge_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after merging the earliest staged batch as the next load."""
    cat = Catalog(spark, folder)
    path, seq = earliest_staged_batch(cat)
    batch = cat.staged_cells.filter(F.col("batch") == path)
    return retention.merge_batch(cat.table_cells, batch, seq).select(*CELL_COLUMNS, "load_seq")


def batch_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What publishing the earliest staged batch would change: new, replaced or same."""
    cat = Catalog(spark, folder)
    path, _ = earliest_staged_batch(cat)
    batch = (
        cat.staged_cells.filter(F.col("batch") == path)
        .groupBy(*COORDINATES).agg(F.max("value").alias("new_value"))
    )
    stored = retention.latest_per_coordinate(cat.table_cells.join(batch.select(*COORDINATES), list(COORDINATES), "left_semi"))
    joined = batch.join(stored.select(*COORDINATES, F.col("value").alias("old_value")), list(COORDINATES), "left")
    change = (
        F.when(F.col("old_value").isNull(), F.lit("new"))
        .when(F.col("old_value") == F.col("new_value"), F.lit("same"))
        .otherwise(F.lit("replaced"))
    )
    return joined.select(*COORDINATES, change.alias("change"), "old_value", "new_value")


def duplicate_coordinates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates and timestamps holding conflicting values, and the value a read keeps."""
    cat = Catalog(spark, folder)
    agg = cat.table_cells.groupBy(*COORDINATES).agg(
        F.count_distinct("value").alias("n_values"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("load_seq").alias("n_loads"),
        F.max(retention.winning_cell()).alias("_w"),
    )
    return agg.filter(F.col("n_values") > 1).select(
        *COORDINATES,
        F.col("n_values").cast("long"),
        F.col("n_rows").cast("long"),
        F.col("n_loads").cast("long"),
        F.col("_w.value").alias("kept_value"),
    )


def qualifier_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Visible qualifiers per family with cell and key counts and their time span."""
    snap = snapshot(Catalog(spark, folder))
    return snap.groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_distinct("row_key").alias("row_keys"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def load_history_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per load: cells written, keys touched, and cells reads still see from it."""
    cat = Catalog(spark, folder)
    stored = cat.table_cells.groupBy("load_seq").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("row_key").alias("row_keys")
    )
    visible = snapshot(cat, keep_load_seq=True).groupBy("load_seq").agg(F.count(F.lit(1)).alias("visible"))
    runs = cat.load_runs.filter(F.col("load_seq").isNotNull()).select("load_seq", "load_ts").dropDuplicates(["load_seq"])
    return (
        stored.join(visible, "load_seq", "left")
        .join(runs, "load_seq", "left")
        .select(
            F.col("load_seq").cast("long"),
            F.col("load_ts").cast("long"),
            F.col("n_rows").cast("long"),
            F.col("row_keys").cast("long"),
            F.coalesce("visible", F.lit(0)).cast("long").alias("visible"),
        )
    )
