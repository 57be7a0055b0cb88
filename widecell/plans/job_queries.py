"""Queries that run load jobs and table maintenance end to end.

Every run writes below a fresh folder under the session's checkpoint root:
the table's own files and run log, quarantined records, and staging folders.
Job path templates name logical locations such as ``/data/staging/...``;
runs here place those below the same fresh folder.  The existing table is
``table_cells`` with its run log ``load_runs``; a run's loads are published
on top of them and the result is the table as a read at the run's clock
sees it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widecell.functions.columns import region_of
from widecell.functions.paths import resolve_path
from widecell.operators import cells as cell_ops
from widecell.operators import layout
from widecell.operators.changes import table_changes
from widecell.plans import jobs
from widecell.plans.catalog import Catalog
from widecell.plans.erasure import erase_keys
from widecell.plans.source_queries import late_files, resolve_partition_paths
from widecell.plans.store import TableStore
from widecell.plans.table_queries import _laid_out
from widecell.session import new_work_dir
from widecell.sinks.files import read_sorted_files
from widecell.sources.delimited import records_from_lines
from widecell.spec import Clock
from widecell.functions.frames import rows_frame

TABLE = "user_scores"
EXAMPLE_RUN_ID = "0f1e2d3c-4b5a-4697-8887-766554433221"
# Clocks and load times of the example runs (UTC; epoch ms).
HOUR_CLOCK = "2024-03-07 06:10:00"
HOUR_LOAD_TS = 1709791800000
DAY_CLOCK = "2024-03-08 00:00:00"
DAY_LOAD_TS = 1709856000000


def _store(cat: Catalog, work: str, table: str = TABLE, existing: bool = True) -> TableStore:
    spec = cat.table_spec(table)
    if existing:
        return TableStore(cat.spark, f"{work}/table", spec, cat.table_cells, cat.load_runs)
    return TableStore(cat.spark, f"{work}/table", spec)


def _run_id(job: str, clock: str) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"{job}/{clock}"))


def _run(spark, folder, job_name, clock, load_ts, run_id=None, table=TABLE, existing=True, publish=True,
         whole_slots=False):
    cat = Catalog(spark, folder)
    work = new_work_dir(spark, job_name)
    store = _store(cat, work, table, existing)
    job = cat.job(job_name)
    result = jobs.run_job(
        spark, job, store, cat.landing, clock, load_ts, run_id or _run_id(job_name, clock), path_root=f"{work}/fs",
        publish=publish, whole_slots=whole_slots,
    )
    return store, result


# -- layout writes -------------------------------------------------------------


def write_sorted_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cells written as sorted Snappy Parquet per slot, read back with file positions."""
    from widecell.sinks import files

    laid = _laid_out(Catalog(spark, folder))
    path = new_work_dir(spark, "sorted")
    files.write_sorted_files(laid, path, compression="snappy")
    return files.read_sorted_files(spark, path, with_position=True)


def stage_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The market job's 06:10 run staged (not published), read back from its batch folder."""
    store, result = _run(spark, folder, "market_hourly", HOUR_CLOCK, HOUR_LOAD_TS, EXAMPLE_RUN_ID, publish=False)
    frames = [read_sorted_files(spark, p) for p in result.staged_paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("family", "region", "bucket", "row_key", "qualifier", "ts", "value")


# -- hourly jobs ------------------------------------------------------------------


def run_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The table after the market job's 06:10 run, read at the run's clock."""
    store, _ = _run(spark, folder, "market_hourly", HOUR_CLOCK, HOUR_LOAD_TS, EXAMPLE_RUN_ID)
    return store.snapshot(Clock(HOUR_CLOCK).epoch_ms)


def run_web_job(spark: SparkSession, folder: str) -> DataFrame:
    """The table after the web job's 06:10 run (CSV with header, a family the table lacks)."""
    store, _ = _run(spark, folder, "web_hourly", HOUR_CLOCK, HOUR_LOAD_TS)
    return store.snapshot(Clock(HOUR_CLOCK).epoch_ms)


def run_app_job(spark: SparkSession, folder: str) -> DataFrame:
    """The table after the app job's 06:10 run (plain TSV, 100 files per region capped at 32)."""
    store, _ = _run(spark, folder, "app_hourly", HOUR_CLOCK, HOUR_LOAD_TS, whole_slots=True)
    return store.snapshot(Clock(HOUR_CLOCK).epoch_ms)


def run_category_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """The category index table after its 06:10 run, with each cell's region."""
    store, _ = _run(spark, folder, "category_index", HOUR_CLOCK, HOUR_LOAD_TS, table="category_scores", existing=False)
    snap = store.snapshot(Clock(HOUR_CLOCK).epoch_ms)
    return layout.assign_region(snap, store.table.start_keys)


def run_full_reload_job(spark: SparkSession, folder: str) -> DataFrame:
    """The table after reloading one fixed folder, staged under the backup root and loaded from it."""
    store, _ = _run(spark, folder, "market_full_reload", DAY_CLOCK, DAY_LOAD_TS, EXAMPLE_RUN_ID)
    return store.snapshot(Clock(DAY_CLOCK).epoch_ms)


def run_all_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Both tables after every configured job ran at 06:10, read at that clock."""
    cat = Catalog(spark, folder)
    work = new_work_dir(spark, "all-jobs")
    stores = {
        TABLE: _store(cat, f"{work}/{TABLE}"), "category_scores": _store(cat, f"{work}/category_scores", "category_scores", existing=False),
    }
    problems: dict[str, list[str]] = {}
    for r in check_job_specs(spark, folder).collect():
        if r["problems"] and "family_not_in_table" not in r["problems"]:  # families the table lacks are only dropped
            problems.setdefault(r["job_name"], []).append(f"{r['family']}: {', '.join(r['problems'])}")
    names = [r["job_name"] for r in cat.load_jobs.select("job_name").distinct().collect()]
    jobs.run_all(spark, names, cat.job, problems, stores, cat.landing, HOUR_CLOCK, HOUR_LOAD_TS, path_root=f"{work}/fs")
    read = [s.snapshot(Clock(HOUR_CLOCK).epoch_ms).select(F.lit(name).alias("table_name"), "*") for name, s in stores.items()]
    return read[0].unionByName(read[1])


# -- loads from other inputs ----------------------------------------------------------


def load_wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The table after loading caller-built wide rows with their own timestamps."""
    cat = Catalog(spark, folder)
    work = new_work_dir(spark, "wide")
    store = _store(cat, work)
    jobs.load_wide_rows(store, cat.wide_rows, _run_id("wide_rows", DAY_CLOCK), DAY_CLOCK)
    return store.snapshot(Clock(DAY_CLOCK).epoch_ms)


def load_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table after loading typed events at their own times, each user's latest kept by type."""
    cat = Catalog(spark, folder)
    store = _store(cat, new_work_dir(spark, "events"))
    cells = cell_ops.event_cells(cat.events, "meta")
    jobs.load_cells(store, cells, "events", _run_id("events", DAY_CLOCK), DAY_CLOCK)
    return store.snapshot(Clock(DAY_CLOCK).epoch_ms)


def load_staged_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest unpublished staged batch, split at the current start keys and loaded."""
    cat = Catalog(spark, folder)
    work = new_work_dir(spark, "staged")
    store = _store(cat, work)
    runs = jobs.staged_runs(store)[:1]
    seq = jobs.publish_staged_table(store, cat.staged_cells, runs)[0]
    loaded = store.stored_cells(with_layout=True).filter(F.col("load_seq") == seq)
    return loaded.select("family", "region", "row_key", "qualifier", "ts", "value")


def restart_interrupted_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The table after publishing every staged, unpublished batch in clock order."""
    cat = Catalog(spark, folder)
    store = _store(cat, new_work_dir(spark, "restart"))
    jobs.restart_interrupted_loads(store, cat.staged_cells)
    return store.snapshot(Clock(DAY_CLOCK).epoch_ms)


def backfill_clocks(start: str = "2024-03-02 00:10:00", hours: int = 168) -> list[str]:
    from datetime import datetime, timedelta

    t0 = datetime.strptime(start, "%Y-%m-%d %H:%M:%S")
    return [(t0 + timedelta(hours=i)).strftime("%Y-%m-%d %H:%M:%S") for i in range(hours)]


def backfill_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The table after a week of hourly market runs, read at 2024-03-09 00:00 UTC."""
    cat = Catalog(spark, folder)
    work = new_work_dir(spark, "backfill")
    store = _store(cat, work)
    jobs.backfill(spark, cat.job("market_hourly"), store, cat.landing, backfill_clocks(), path_root=f"{work}/fs")
    return store.snapshot(Clock("2024-03-09 00:00:00").epoch_ms)


def rebuild_table_from_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The table rebuilt from retained staged batches alone, replayed in run order."""
    cat = Catalog(spark, folder)
    store = _store(cat, new_work_dir(spark, "rebuild"), existing=False)
    jobs.rebuild_from_batches(store, cat.staged_cells, cat.load_runs)
    return store.snapshot(Clock(DAY_CLOCK).epoch_ms)


def catch_up_late_files(spark: SparkSession, folder: str) -> DataFrame:
    """The table after loading the market files that published runs missed."""
    cat = Catalog(spark, folder)
    work = new_work_dir(spark, "catchup")
    store = _store(cat, work)
    jobs.catch_up_files(
        spark, cat.job("market_hourly"), store, cat.landing, late_files(cat).select("path"),
        DAY_CLOCK, DAY_LOAD_TS, _run_id("catch_up", DAY_CLOCK), path_root=f"{work}/fs",
    )
    return store.snapshot(Clock(DAY_CLOCK).epoch_ms)


def compact_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table rewritten as one load of the cells reads still see, with regions."""
    cat = Catalog(spark, folder)
    store = _store(cat, new_work_dir(spark, "compact"))
    jobs.compact(store, Clock(DAY_CLOCK).epoch_ms, _run_id("compact", DAY_CLOCK))
    return store.stored_cells(with_layout=True).select("row_key", "family", "qualifier", "ts", "value", "region")


# New start keys of the re-split, regions 0 to 19 in order.
RESPLIT_KEYS = ("", "1", "100", "102", "104", "106", "11", "12", "13", "15", "16", "2", "3", "4", "5", "6", "7", "8", "9", "a")


def resplit_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored cell, unchanged, moved to twenty new regions."""
    cat = Catalog(spark, folder)
    store = _store(cat, new_work_dir(spark, "resplit"))
    moved = jobs.resplit(store, RESPLIT_KEYS, _run_id("resplit", DAY_CLOCK))
    return moved.stored_cells(with_layout=True).select(
        "row_key", "family", "qualifier", "ts", "value", "load_seq", "region"
    )


# -- job checks and audits ---------------------------------------------------------------


def qualifier_collision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifiers of family ``cf`` that more than one (ruleId, categoryId) pair produces."""
    cat = Catalog(spark, folder)
    job = cat.job("market_hourly")
    lines = cat.score_lines.filter(F.col("path").endswith(".tsv") | F.col("path").endswith(".tsv.gz"))
    records = records_from_lines(lines, job.columns, "\t", False)
    cf = [f for f in job.families if f.name == "cf"]
    from widecell.functions.columns import composite_qualifier

    q = records.select(
        composite_qualifier(cf[0].qualifier_parts, job.qualifier_separator).alias("qualifier"),
        F.struct("ruleId", "categoryId").alias("pair"),
    )
    return (
        q.groupBy("qualifier")
        .agg(F.count_distinct("pair").alias("pairs"), F.count(F.lit(1)).alias("records"))
        .filter(F.col("pairs") > 1)
        .select("qualifier", F.col("pairs").cast("long"), F.col("records").cast("long"))
    )


def check_job_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of every job family recipe, found from the definitions alone."""
    cat = Catalog(spark, folder)
    paths = resolve_partition_paths(spark, folder)
    src = paths.filter(F.col("family").isNull()).select("job_name", F.col("error").alias("src_error"))
    dst = paths.filter(F.col("family").isNotNull()).select("job_name", "family", F.col("error").alias("dst_error"))
    jobs_df = cat.load_jobs.select("job_name", "columns_in_order", "key_column", "table_name")
    tf = cat.table_families.select("table_name", "family", F.lit(True).alias("_in_table")).dropDuplicates(["table_name", "family"])
    fam = cat.job_families.dropDuplicates(["job_name", "family"])
    j = (
        fam.join(jobs_df, "job_name", "left")
        .join(tf, ["table_name", "family"], "left")
        .join(src, "job_name", "left")
        .join(dst, ["job_name", "family"], "left")
    )
    parts = F.concat(F.col("qualifier_parts"), F.array(F.col("value_part")))
    tags_ok = F.forall(parts, lambda p: p["tag"].isin("TEXT", "VALUE"))
    cols_ok = F.forall(
        parts, lambda p: (p["tag"] != "VALUE") | F.coalesce(F.array_contains(F.col("columns_in_order"), p["token"]), F.lit(False))
    )
    codes = F.array(
        F.when(F.col("_in_table").isNull(), F.lit("family_not_in_table")),
        F.when(~tags_ok, F.lit("unknown_tag")),
        F.when(~cols_ok, F.lit("unknown_column")),
        F.when(~F.coalesce(F.array_contains(F.col("columns_in_order"), F.col("key_column")), F.lit(False)), F.lit("key_not_in_columns")),
        F.when(F.col("files_per_region") < 1, F.lit("bad_files_per_region")),
        F.when(F.col("src_error").isNotNull(), F.lit("bad_source_segments")),
        F.when(F.col("dst_error").isNotNull(), F.lit("bad_dest")),
    )
    problems = F.array_sort(F.array_distinct(F.filter(codes, lambda c: c.isNotNull())))
    return j.select("job_name", "family", problems.alias("problems"))


def load_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per family of the market job's 06:10 run: files, records, set aside, cells, keys, regions."""
    cat = Catalog(spark, folder)
    job = cat.job("market_hourly")
    table = cat.table_spec(TABLE)
    src = resolve_path(spark, job.source_base, _segs(job), HOUR_CLOCK)
    rel = cat.landing.relative(src)
    from widecell.sources.delimited import folder_of

    files = cat.source_files.filter(F.col("path").startswith(rel) & (folder_of(F.col("path")) == rel)).count()
    records = cat.landing.read_folder(src, job.columns, job.delimiter, job.has_header)
    checked = records.withColumn("_bad", F.col("uid").isNull() | F.col("prob").isNull())
    totals = checked.agg(F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("_bad"), 1)).alias("set_aside")).first()
    cells = cell_ops.fan_out_job(checked.filter(~F.col("_bad")), job)
    per_family = cells.groupBy("family").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_distinct("row_key").alias("row_keys"),
        F.count_distinct(region_of(F.col("row_key"), table.start_keys)).cast("int").alias("regions"),
    )
    fams = rows_frame(spark, [(f.name,) for f in job.families], "family string")
    return fams.join(per_family, "family", "left").select(
        "family",
        F.lit(files).cast("long").alias("files"),
        F.lit(totals["records"]).cast("long").alias("records"),
        F.lit(totals["set_aside"]).cast("long").alias("set_aside"),
        F.coalesce("cells", F.lit(0)).cast("long").alias("cells"),
        F.coalesce("row_keys", F.lit(0)).cast("long").alias("row_keys"),
        F.coalesce("regions", F.lit(0)).cast("int").alias("regions"),
    )


def _segs(job):
    from widecell.spec import segments_json

    return segments_json(job.source_segments)


# -- corrections and exports ---------------------------------------------------------------


def _own_store(cat: Catalog, work: str) -> TableStore:
    """The existing table with its cells written into its own files, one folder a load."""
    store = TableStore(cat.spark, f"{work}/table", cat.table_spec(TABLE))
    jobs.take_over(store, cat.table_cells)
    return store


def erase_users(spark: SparkSession, folder: str) -> DataFrame:
    """Erase one user, and all whose key has an MD5 that starts with 0, from the table and its retained batches."""
    cat = Catalog(spark, folder)
    store = _own_store(cat, new_work_dir(spark, "erase"))
    batches = jobs.retain_batches(store, cat.staged_cells)
    listed = cat.table_cells.select("row_key").where(
        (F.col("row_key") == "1100000000000000007") | F.md5(F.encode("row_key", "UTF-8")).startswith("0")
    )
    counts = erase_keys(store, listed, _run_id("erase", DAY_CLOCK))
    names = rows_frame(spark, [(path, name) for name, path in batches.items()], "batch string, name string")
    return counts.join(names, "batch", "left").select(
        F.when(F.col("batch").isNull(), "table").otherwise("staged").alias("store"),
        F.coalesce(F.col("load_seq").cast("string"), "name").alias("part"), "erased", "kept",
    )


def revert_load(spark: SparkSession, folder: str) -> DataFrame:
    """The table after load 44 is taken out of it."""
    cat = Catalog(spark, folder)
    store = _store(cat, new_work_dir(spark, "revert"))
    jobs.revert_load(store, 44, reason="bad source files")
    return store.snapshot(Clock(DAY_CLOCK).epoch_ms)


def export_table_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What changed between the table after load 40, read a day earlier, and the table now."""
    cat = Catalog(spark, folder)
    store = _store(cat, new_work_dir(spark, "export"))
    old = store.snapshot(Clock("2024-03-07 00:00:00").epoch_ms, up_to_load=40)
    return table_changes(old, store.snapshot(Clock(DAY_CLOCK).epoch_ms))


def table_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files, rows and bytes of the stored table for each load, family and region."""
    report = _own_store(Catalog(spark, folder), new_work_dir(spark, "files")).file_report()
    load_seq = F.substring_index("folder", "-", 1).cast("long")  # load folders start with the load's number
    return report.select(load_seq.alias("load_seq"), "family", "region", "files", "rows", "bytes")
