"""Physical plan shapes that the design relies on."""

from __future__ import annotations

import gzip
import os
import re

from pyspark.sql import functions as F

from tests.conftest import folder
from widecell.operators import layout, retention
from widecell.plans import jobs, source_queries
from widecell.plans.catalog import Catalog
from widecell.sources.delimited import FileTree, records_from_lines
from widecell.spec import FamilyRules, TableSpec


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def _job_cells(spark, records):
    cat = Catalog(spark, folder("sf0.01"))
    job, table = cat.job("market_hourly"), cat.table_spec("user_scores")
    cells = jobs.build_cells(records.filter("uid is not null and prob is not null"), job, list(job.families), 1)
    return layout.cluster_by_slot(layout.assign_region(cells, table.start_keys), None, 64)


def test_staging_files_is_one_scan_and_one_exchange(spark, tmp_path):
    root = tmp_path / "land" / "d=2024-03-06" / "h=05" / "p=market"
    os.makedirs(root)
    # A made-up record for the test.
    with gzip.open(root / "a.tsv.gz", "wt") as f:
        f.write("1\t2\t3\t0.5\n")
    cat = Catalog(spark, folder("sf0.01"))
    job = cat.job("market_hourly")
    records = FileTree(spark, str(tmp_path / "land")).read_folder("d=2024-03-06/h=05/p=market/", job.columns, "\t")
    plan = _plan(_job_cells(spark, records))
    assert plan.count("Exchange") == 1
    assert plan.count("FileScan") + plan.count("Scan csv") >= 1
    assert "Python" not in plan


def test_line_table_folder_filter_reaches_the_scan(spark):
    cat = Catalog(spark, folder("sf0.01"))
    job = cat.job("market_hourly")
    records = cat.landing.read_folder("/data/landing/scores/d=2024-03-06/h=05/p=market/", job.columns, "\t")
    plan = _plan(_job_cells(spark, records))
    assert "StringStartsWith(path,d=2024-03-06/h=05/p=market/)" in plan
    assert plan.count("Exchange") == 2
    assert "Python" not in plan


def test_snapshot_filters_reach_the_scan(spark):
    cat = Catalog(spark, folder("sf0.01"))
    table = cat.table_spec("user_scores")
    cells = cat.table_cells.filter((F.col("family") == "cf") & (F.col("row_key") >= "2") & (F.col("row_key") < "4"))
    plan = _plan(retention.read_snapshot(cells, table, 1709856000000))
    assert "GreaterThanOrEqual(ts," in plan and "GreaterThanOrEqual(row_key,2)" in plan
    assert plan.count("Exchange") == 2


def test_families_with_one_version_are_shuffled_once(spark):
    table = TableSpec("t", (FamilyRules("cf", 1, None),), ("",))
    rows = [("k", "cf", "q", ts, value, load) for ts, value, load in ((5, "a", 2), (7, "b", 1), (7, "c", 1), (7, "z", 0), (7, "c", 1))]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, ts long, value string, load_seq long")
    read = retention.read_snapshot(cells, table, 10, keep_load_seq=True)
    assert [tuple(r) for r in read.collect()] == [("k", "cf", "q", 7, "c", 1)]
    assert _plan(read.select("*")).count("Exchange") == 1


def test_finding_copied_lines_also_places_their_records(spark):
    # Lines of two files made up for the test, each listed twice.
    lines = spark.range(4000).selectExpr("concat(id % 2, '.tsv') AS path", "id % 2000 AS line_no", "concat(2000 - id % 2000, '\t', id % 2000 % 7) AS line")
    records = records_from_lines(lines, ["uid", "n"], "\t", place_by=("uid",))
    plan = _plan(records)
    assert plan.count("Exchange") == 1 and "rangepartitioning(uid" in plan
    ranges = records.groupBy(F.spark_partition_id()).agg(F.min("uid").alias("first"), F.max("uid").alias("last"), F.count("uid").alias("n"))
    found = sorted(ranges.select("first", "last", "n").collect())
    assert sum(r["n"] for r in found) == 2000
    assert all(a["last"] <= b["first"] for a, b in zip(found, found[1:]))


def test_inventory_holds_no_row_for_each_line(spark, tmp_path):
    # Files made up for the test: 1,000 lines listed twice and out of order, and an empty file.
    lines = spark.range(2000).selectExpr("'d=1/h=5/p=m/a.tsv' AS path", "1000 - id % 1000 AS line_no", "'x' AS line")
    lines.write.parquet(str(tmp_path / "score_lines.parquet"))
    files = spark.sql("SELECT 'd=1/h=5/p=m/' || name AS path, timestamp'2024-03-07 06:00:00' AS landed_at FROM VALUES ('a.tsv'), ('b.tsv') AS t(name)")
    files.write.parquet(str(tmp_path / "source_files.parquet"))
    found = source_queries.partition_inventory(spark, str(tmp_path))
    assert [tuple(r)[:6] for r in found.collect()] == [("1", "5", "m", 2, 1, 1000)]
    assert not re.search(r"keys=\[[^\]]*\bline_no#", _plan(found))
