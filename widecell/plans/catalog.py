"""Named input tables of a deployment, read from one folder of Parquet files.

``Catalog(spark, folder)`` opens ``<folder>/<name>.parquet`` lazily.  The
tables are:

* ``score_lines`` (path, line_no, line): the landed source files as lines;
* ``source_files`` (path, landed_at): the landing folder's listing;
* ``load_jobs`` and ``job_families``: declarative load jobs;
* ``table_families`` and ``region_bounds``: target table definitions;
* ``table_cells``: stored cells with the ``load_seq`` that wrote them;
* ``staged_cells``: cells of staged batches, with their old layout;
* ``wide_rows``: caller-built nested rows;
* ``load_runs``: the run log.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from widecell.sources.delimited import LineTable
from widecell.spec import JobSpec, TableSpec, load_job_spec, load_table_spec

# Landing root that job source bases point below; line tables hold paths
# relative to it.
LANDING_ROOT = "/data/landing/scores/"


class Catalog:
    def __init__(self, spark: SparkSession, folder: str, landing_root: str = LANDING_ROOT):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.landing_root = landing_root
        self._jobs: dict[str, JobSpec] = {}
        self._tables: dict[str, TableSpec] = {}

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    @cached_property
    def landing(self) -> LineTable:
        return LineTable(self.table("score_lines"), self.landing_root)

    def job(self, name: str) -> JobSpec:
        if name not in self._jobs:
            self._jobs[name] = load_job_spec(self.table("load_jobs"), self.table("job_families"), name)
        return self._jobs[name]

    def table_spec(self, name: str) -> TableSpec:
        if name not in self._tables:
            self._tables[name] = load_table_spec(self.table("table_families"), self.table("region_bounds"), name)
        return self._tables[name]
