"""Queries over cell shapes: records to cells, wide rows, families and encoding.

Each function takes a session and the folder of input tables and returns a
lazy DataFrame.  Source records are the market feed: every ``.tsv.gz`` file
of the landing area, read with the ``market_hourly`` job's columns and
delimiter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from widecell.operators import cells as ops
from widecell.plans.catalog import Catalog
from widecell.sources.delimited import feed_lines, records_from_lines

MARKET_JOB = "market_hourly"
TABLE = "user_scores"
# Load time of the example run, 2024-03-07 06:10:00 UTC in epoch ms.
EXAMPLE_LOAD_TS = 1709791800000


def market_records(cat: Catalog) -> tuple[DataFrame, object]:
    """Records of every market (``.tsv.gz``) file, read by the market job's settings."""
    job = cat.job(MARKET_JOB)
    lines = feed_lines(cat.score_lines, ".tsv.gz")
    return records_from_lines(lines, job.columns, job.delimiter, job.has_header), job


def derive_row_key(spark: SparkSession, folder: str) -> DataFrame:
    """Row key of every market record: the job's key column exactly as read."""
    records, job = market_records(Catalog(spark, folder))
    return ops.derive_row_key(records, job.key_column)


def composite_qualifier(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifier of family ``cf`` for every market record (parts joined in order)."""
    records, job = market_records(Catalog(spark, folder))
    cf = [f for f in job.families if f.name == "cf"]
    return ops.fan_out_job(records, job, cf).select("row_key", "qualifier")


def cell_value(spark: SparkSession, folder: str) -> DataFrame:
    """Value of every family's cell for every market record (field or constant)."""
    records, job = market_records(Catalog(spark, folder))
    return ops.fan_out_job(records, job).select("row_key", "family", "value")


def stamp_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The ``cf`` cells of a run, each stamped with the run's one load time."""
    records, job = market_records(Catalog(spark, folder))
    cf = [f for f in job.families if f.name == "cf"]
    cells = ops.fan_out_job(records, job, cf)
    return ops.stamp_cells(cells, EXAMPLE_LOAD_TS).select("row_key", "qualifier", "value", "ts")


def fan_out_families(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured family's cell for every market record, from one scan."""
    records, job = market_records(Catalog(spark, folder))
    return ops.fan_out_job(records, job).select("row_key", "family", "qualifier", "value")


def flatten_wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Caller-built wide rows as one cell per nested entry."""
    return ops.flatten_wide_rows(Catalog(spark, folder).wide_rows)


def group_wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cells nested into one row per key, all duplicates kept."""
    return ops.group_wide_rows(Catalog(spark, folder).table_cells.drop("load_seq"))


def union_families(spark: SparkSession, folder: str) -> DataFrame:
    """Market cells of both families plus flattened wide-row cells, as one cell set."""
    cat = Catalog(spark, folder)
    records, job = market_records(cat)
    # Both families come from one projection of one scan; the union then adds
    # the wide-row cells.
    built = ops.stamp_cells(ops.fan_out_job(records, job), EXAMPLE_LOAD_TS)
    return ops.union_families([built, ops.flatten_wide_rows(cat.wide_rows)])


def keep_table_families(spark: SparkSession, folder: str) -> DataFrame:
    """Wide-row cells of the families the table has; others are dropped with a warning."""
    cat = Catalog(spark, folder)
    table = cat.table_spec(TABLE)
    return ops.keep_table_families(ops.flatten_wide_rows(cat.wide_rows), table.family_names)


def encode_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cells as byte cells: key, qualifier and value in UTF-8."""
    return ops.encode_cells(Catalog(spark, folder).table_cells)
