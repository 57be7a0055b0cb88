"""Queries over the landing area: scanning, resolving folders and auditing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widecell.functions.paths import folder_parts, landing_lag_seconds, ntz_from_instant, resolve_path, resolve_path_column, utc_ntz
from widecell.plans.catalog import Catalog
from widecell.sinks.files import write_quarantine
from widecell.session import new_work_dir
from widecell.sources.delimited import feed_lines, folder_of, read_by_extension, records_from_lines
from widecell.spec import segments_json, PathSegment

MARKET_JOB = "market_hourly"
RECORD_COLUMNS = ("path", "uid", "categoryId", "ruleId", "prob")


def _scan(cat: Catalog, job_name: str, suffix: str) -> DataFrame:
    job = cat.job(job_name)
    lines = feed_lines(cat.score_lines, suffix)
    return records_from_lines(lines, job.columns, job.delimiter, job.has_header)


def scan_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Every plain tab-separated (``.tsv``) file as records of nullable strings."""
    return _scan(Catalog(spark, folder), "app_hourly", ".tsv")


def scan_with_header(spark: SparkSession, folder: str) -> DataFrame:
    """Every comma-separated (``.csv``) file, its header line skipped, columns by position."""
    return _scan(Catalog(spark, folder), "web_hourly", ".csv")


def scan_gzip(spark: SparkSession, folder: str) -> DataFrame:
    """Every gzip tab-separated (``.tsv.gz``) file as records."""
    return _scan(Catalog(spark, folder), MARKET_JOB, ".tsv.gz")


def read_job_folder(cat: Catalog, job, folder_path: str, keep_line_no: bool = False) -> DataFrame:
    """Records of the files directly in one resolved folder, by the job's settings."""
    return cat.landing.read_folder(folder_path, job.columns, job.delimiter, job.has_header, keep_line_no=keep_line_no)


def scan_text_partition(spark: SparkSession, folder: str) -> DataFrame:
    """The one folder that constant segments name below a base; no other folder is read."""
    cat = Catalog(spark, folder)
    job = cat.job(MARKET_JOB)
    segs = segments_json([PathSegment("d", "2024-03-06"), PathSegment("h", "05"), PathSegment("p", "market")])
    path = resolve_path(spark, "/data/landing/scores", segs, "2024-03-07 00:10:00")
    return read_job_folder(cat, job, path)


def scan_relative_partition(spark: SparkSession, folder: str) -> DataFrame:
    """The folder the market job's date segments name at 2024-03-07 00:10 UTC."""
    cat = Catalog(spark, folder)
    job = cat.job(MARKET_JOB)
    path = resolve_path(spark, job.source_base, segments_json(job.source_segments), "2024-03-07 00:10:00")
    return read_job_folder(cat, job, path)


def resolve_partition_paths(spark: SparkSession, folder: str, clock: str = "2024-03-07 00:10:00") -> DataFrame:
    """Every job's source folder and every family's staging folder at one clock."""
    cat = Catalog(spark, folder)
    at = utc_ntz(clock)
    jobs = cat.load_jobs.select(
        "job_name",
        F.lit(None).cast("string").alias("family"),
        resolve_path_column(F.col("source_base"), F.col("source_segments"), at).alias("r"),
    )
    fams = cat.job_families.dropDuplicates(["job_name", "family"]).select(
        "job_name", "family", resolve_path_column(F.col("dest_base"), F.col("dest_segments"), at).alias("r")
    )
    return jobs.unionByName(fams).select("job_name", "family", "r.path", "r.error")


def set_aside_reason(key: str = "uid", value: str = "prob"):
    """Why a record cannot load: a null or empty key, else a null value."""
    k, v = F.col(key), F.col(value)
    return F.when(k.isNull() | (k == ""), F.lit("null_key")).when(v.isNull(), F.lit("null_value"))


def validate_source_records(spark: SparkSession, folder: str) -> DataFrame:
    """Source records a load must set aside, with the reason, written to a quarantine folder."""
    cat = Catalog(spark, folder)
    job = cat.job(MARKET_JOB)
    records = read_by_extension(cat.score_lines, job.columns)
    bad = records.withColumn("reason", set_aside_reason()).filter(F.col("reason").isNotNull())
    target = new_work_dir(spark, "quarantine")
    write_quarantine(bad, target)
    return spark.read.schema(bad.schema).parquet(target).select(*RECORD_COLUMNS, "reason")


def partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing folder: files, empty files, distinct lines and landing times.

    Line numbers are marked as bits of one number for every 64 lines, so a task
    holds a row for each of those instead of one for each line.
    """
    cat = Catalog(spark, folder)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("line_no").bitwiseAND(63).cast("int"))
    marked = cat.score_lines.groupBy("path", F.shiftright("line_no", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    lines = marked.groupBy("path").agg(F.coalesce(F.sum(F.bit_count("bits")), F.lit(0)).alias("lines"))
    files = cat.source_files.join(lines, "path", "left")
    return (
        files.select(*folder_parts(F.col("path")), "landed_at", "lines")
        .groupBy("d", "h", "p")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count(F.when(F.col("lines").isNull(), 1)).alias("empty_files"),
            F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .select("d", "h", "p", "files", "empty_files", "lines", "first_landed", "last_landed")
    )


def approx_distinct_row_keys(spark: SparkSession, folder: str, rsd: float = 0.02) -> DataFrame:
    """Per hourly market folder: exact records and a HyperLogLog estimate of distinct keys.

    The sketch is merged across tasks, so a folder's keys are never gathered
    in one place; ``rsd`` is the relative standard deviation (2% by default).
    """
    records = scan_gzip(spark, folder)
    return (
        records.select(*folder_parts(F.col("path"))[:2], "uid")
        .groupBy("d", "h")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.approx_count_distinct("uid", rsd).cast("double").alias("approx_keys"),
        )
    )


def late_files(cat: Catalog, job_name: str = MARKET_JOB) -> DataFrame:
    """Files that landed in a published run's folder after the run read it.

    Each run's folder is resolved from the job's segments at the run's own
    clock; runs and listed files then meet in an equi-join on the folder.
    """
    jobs = cat.load_jobs.filter(F.col("job_name") == job_name).select("job_name", "source_base", "source_segments")
    runs = cat.load_runs.filter((F.col("job_name") == job_name) & (F.col("status") == "published"))
    resolved = runs.join(jobs, "job_name").select(
        "run_id",
        "as_of",
        F.col("source_base"),
        resolve_path_column(F.col("source_base"), F.col("source_segments"), ntz_from_instant(F.col("as_of")))["path"].alias("folder"),
    )
    base_dir = F.when(F.col("source_base").endswith("/"), F.col("source_base")).otherwise(F.concat("source_base", F.lit("/")))
    # Folders relative to the landing base, as listed paths are.
    resolved = (
        resolved.filter(F.col("folder").isNotNull())
        .withColumn("base_dir", base_dir)
        .select("run_id", "as_of", F.expr("substring(folder, length(base_dir) + 1)").alias("folder"))
    )
    files = cat.source_files.select("path", "landed_at", folder_of(F.col("path")).alias("folder"))
    return (
        resolved.join(files, "folder")
        .filter(F.col("landed_at") > F.col("as_of"))
        .select(
            "run_id",
            "path",
            "landed_at",
            F.floor((F.unix_micros("landed_at") - F.unix_micros("as_of")) / F.lit(1_000_000)).cast("long").alias("late_by_seconds"),
        )
    )


def late_files_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files that published market runs missed because they landed after the run."""
    return late_files(Catalog(spark, folder))


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing folder and reason, how many records a load would set aside.

    Every file is read as its name says; a feed whose set-aside share grows
    shows up here before its loads go thin.
    """
    cat = Catalog(spark, folder)
    job = cat.job(MARKET_JOB)
    records = read_by_extension(cat.score_lines, job.columns)
    marked = records.withColumn("reason", set_aside_reason())
    return (
        marked.select(*folder_parts(F.col("path")), "reason")
        .groupBy("d", "h", "p")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("reason") == "null_key", 1)).alias("null_key"),
            F.count(F.when(F.col("reason") == "null_value", 1)).alias("null_value"),
        )
        .select("d", "h", "p", "records", "null_key", "null_value",
                ((F.col("null_key") + F.col("null_value")) / F.col("records")).alias("set_aside_share"))
    )


def landing_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and day, how long after its hour ends each folder's files land.

    A folder ``d=D/h=H`` covers the hour starting at D H:00 UTC; a file's lag
    is its landing time minus the end of that hour, in seconds.  The spread
    of lags says how long after the hour a run must wait to see its files.
    """
    cat = Catalog(spark, folder)
    lag = landing_lag_seconds(F.col("path"), F.col("landed_at"))
    with_lag = cat.source_files.select(*folder_parts(F.col("path")), lag.alias("lag_seconds"))
    return with_lag.groupBy("p", "d").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("lag_seconds").alias("min_lag_seconds"),
        F.percentile("lag_seconds", 0.5).alias("median_lag_seconds"),
        F.max("lag_seconds").alias("max_lag_seconds"),
        F.count(F.when(F.col("lag_seconds") > 3600, 1)).alias("later_than_an_hour"),
    )
