"""A load job over real files: landing folders on disk, staging, quarantine, publish."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from widecell.plans import jobs
from widecell.plans.store import TableStore
from widecell.sources.delimited import FileTree
from widecell.spec import FamilyRules, FamilySpec, JobSpec, Part, PathSegment, TableSpec

# A documented example record, then records made up for the test: one with an
# empty key, one with no value, a repeated one and one with white space around the key.
HOUR_LINES = [
    "1000000005624220581\t100\t5\t0.6",
    "\t101\t3\t0.7",
    "1000000005624220581\t101\t3",
    "2000000000000000001\t7\t1\t0.25",
    "2000000000000000001\t7\t1\t0.25",
    " 3000000000000000002\t8\t2\t0.50",
]
SIBLING_LINES = ["9999999999999999999\t1\t1\t0.9"]


def _write(path, lines, gz=True):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "\n".join(lines) + "\n"
    if gz:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(data)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(data)


@pytest.fixture
def landing(tmp_path):
    root = tmp_path / "landing"
    _write(str(root / "d=2024-03-06/h=05/p=market/part-0.tsv.gz"), HOUR_LINES)
    _write(str(root / "d=2024-03-06/h=5/p=market/part-1.tsv.gz"), SIBLING_LINES)
    _write(str(root / "d=2024-03-06/h=06/p=market/part-2.tsv.gz"), SIBLING_LINES)
    return str(root)


def _job(landing_root, staging_root):
    segs = (
        PathSegment("d", "-d 1 -h 0 -f yyyy-MM-dd", "date"),
        PathSegment("h", "-d 0  -h 1 -f HH", "DATE"),
        PathSegment("p", "market"),
    )
    dest = (PathSegment("d", "-d 1 -h 0 -f yyyy-MM-dd", "date"),)
    fams = (
        FamilySpec("cf", (Part("iab", "TEXT"), Part("ruleId", "VALUE"), Part("categoryId", "VALUE")), Part("prob", "VALUE"),
                   1, staging_root, dest),
        FamilySpec("seen", (Part("categoryId", "VALUE"),), Part("seen", "TEXT"), 3, staging_root, dest),
        FamilySpec("x", (Part("ruleId", "VALUE"),), Part("prob", "VALUE"), 1, staging_root, dest),
    )
    return JobSpec("market", landing_root, segs, "\t", ("uid", "categoryId", "ruleId", "prob"), "uid", "t", "-",
                   False, True, fams)


TABLE = TableSpec("t", (FamilyRules("cf", 1, 7_776_000), FamilyRules("seen", 3, None)), ("", "2"))


def test_run_over_files(spark, tmp_path, landing):
    staging = str(tmp_path / "staging")
    store = TableStore(spark, str(tmp_path / "table"), TABLE)
    job = _job(landing, staging)
    result = jobs.run_job(spark, job, store, FileTree(spark, landing), "2024-03-07 06:10:00", 1709791800000, "run-1")

    assert result.records == 6 and result.set_aside == 2
    assert result.staged_paths == [f"{staging}/d=2024-03-06/t_run-1"]
    staged = spark.read.parquet(result.staged_paths[0])
    assert {r[0] for r in staged.select("family").distinct().collect()} == {"cf", "seen"}

    quarantined = spark.read.parquet(f"{store.root}/quarantine/run-1").select("uid", "reason").collect()
    assert sorted((r["reason"], r["uid"] or "") for r in quarantined) == [("null_key", ""), ("null_value", "1000000005624220581")]

    snap = store.snapshot(1709791800000)
    got = sorted(tuple(r) for r in snap.collect())
    want = sorted([
        ("1000000005624220581", "cf", "iab-5-100", 1709791800000, "0.6"),
        ("1000000005624220581", "seen", "100", 1709791800000, "seen"),
        ("2000000000000000001", "cf", "iab-1-7", 1709791800000, "0.25"),
        ("2000000000000000001", "seen", "7", 1709791800000, "seen"),
        (" 3000000000000000002", "cf", "iab-2-8", 1709791800000, "0.50"),
        (" 3000000000000000002", "seen", "8", 1709791800000, "seen"),
    ])
    assert got == want

    runs = store.runs().filter(F.col("run_id") == "run-1").collect()
    assert runs[0]["status"] == "published" and runs[0]["load_seq"] == 1 and runs[0]["set_aside"] == 2


def test_staged_folder_is_never_overwritten(spark, tmp_path, landing):
    staging = str(tmp_path / "staging")
    store = TableStore(spark, str(tmp_path / "table"), TABLE)
    job = _job(landing, staging)
    jobs.run_job(spark, job, store, FileTree(spark, landing), "2024-03-07 06:10:00", 1, "run-1", publish=False)
    with pytest.raises(AnalysisException):
        jobs.run_job(spark, job, store, FileTree(spark, landing), "2024-03-07 06:10:00", 1, "run-1", publish=False)


def test_files_stay_in_stored_order_and_regions(spark, tmp_path, landing):
    staging = str(tmp_path / "staging")
    store = TableStore(spark, str(tmp_path / "table"), TABLE)
    result = jobs.run_job(spark, _job(landing, staging), store, FileTree(spark, landing), "2024-03-07 06:10:00", 5, "r")
    from widecell.sinks.files import read_sorted_files

    rows = read_sorted_files(spark, result.staged_paths[0], with_position=True).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault((r["family"], r["region"], r["bucket"], r["file"]), []).append(r)
    for (_, region, _, _), cells in by_file.items():
        cells.sort(key=lambda r: r["position"])
        keys = [(c["row_key"].encode(), c["qualifier"].encode(), -c["ts"]) for c in cells]
        assert keys == sorted(keys)
        assert all((c["row_key"].encode() >= b"2") == (region == 1) for c in cells)


def test_restart_publishes_each_staged_batch_once(spark, tmp_path, landing):
    staging = str(tmp_path / "staging")
    store = TableStore(spark, str(tmp_path / "table"), TABLE)
    job = _job(landing, staging)
    jobs.run_job(spark, job, store, FileTree(spark, landing), "2024-03-07 06:10:00", 5, "a", publish=False)
    runs = jobs.staged_runs(store)
    assert [r["run_id"] for r in runs] == ["a"]
    from widecell.sinks.files import read_sorted_files

    staged_table = read_sorted_files(spark, runs[0]["staged_path"]).withColumn("batch", F.lit(runs[0]["staged_path"]))
    assert jobs.publish_staged_table(store, staged_table, runs) == [1]
    assert jobs.staged_runs(store) == []
    assert jobs.restart_interrupted_loads(store, staged_table) == []
    assert store.snapshot(5).count() == 6


def test_publish_links_a_batch_staged_under_current_keys(spark, tmp_path, landing):
    staging = str(tmp_path / "staging")
    store = TableStore(spark, str(tmp_path / "table"), TABLE)
    result = jobs.run_job(spark, _job(landing, staging), store, FileTree(spark, landing), "2024-03-07 06:10:00", 5, "r")
    assert not os.path.exists(store.cells_dir)
    event = store.runs().filter(F.col("run_id") == "r").first()
    assert event["links"] == result.staged_paths[0] and event["status"] == "published"
    assert store.snapshot(5).count() == 6


def test_publish_reroutes_a_batch_staged_under_old_keys(spark, tmp_path, landing):
    staging = str(tmp_path / "staging")
    old = TableStore(spark, str(tmp_path / "old"), TABLE)
    result = jobs.run_job(spark, _job(landing, staging), old, FileTree(spark, landing), "2024-03-07 06:10:00", 5, "r",
                          publish=False)
    new_keys = ("", "1000000005624220582", "3")
    store = TableStore(spark, str(tmp_path / "table"), TABLE.with_start_keys(new_keys))
    event = old.runs().filter(F.col("run_id") == "r").first()
    from widecell.plans.store import RunEvent

    ev = RunEvent(run_id="r", job_name="market", status="staged", staged_path=event["staged_path"])
    assert jobs.publish_staged(store, [(ev, result.staged_paths)], staged_keys=TABLE.start_keys) == [1]
    assert os.path.exists(store.cells_dir)
    cells = store.stored_cells(with_layout=True).collect()
    # Four valid records (one repeated) give eight stored cells; reads collapse the repeat.
    assert len(cells) == 8 and store.snapshot(5).count() == 6
    for c in cells:
        expected = sum(1 for k in new_keys[1:] if k.encode() <= c["row_key"].encode())
        assert c["region"] == expected


def test_time_travel_reads_the_table_after_an_earlier_load(spark, tmp_path, landing):
    staging = str(tmp_path / "staging")
    store = TableStore(spark, str(tmp_path / "table"), TABLE)
    job = _job(landing, staging)
    jobs.run_job(spark, job, store, FileTree(spark, landing), "2024-03-07 06:10:00", 5, "first")
    jobs.run_job(spark, job, store, FileTree(spark, landing), "2024-03-07 06:10:00", 7, "second")
    assert store.snapshot(10, up_to_load=1).select("ts").distinct().collect()[0][0] == 5
    assert sorted(r[0] for r in store.snapshot(10, keep_load_seq=True).select("load_seq").distinct().collect()) == [1, 2]


def test_linked_folders_keep_awkward_family_names(spark, tmp_path):
    from widecell.plans.store import RunEvent
    from widecell.sinks.files import write_sorted_files

    names = ("a b+c=d", "plain")
    table = TableSpec("t", tuple(FamilyRules(n, 1, None) for n in names), ("",))
    store = TableStore(spark, str(tmp_path / "table"), table)
    paths = []
    for i, fam in enumerate(names):
        cells = spark.createDataFrame([("k", fam, "q", 1, f"v{i}", 0, 0)],
                                      "row_key string, family string, qualifier string, ts bigint, value string, "
                                      "region int, bucket int")
        paths.append(write_sorted_files(cells, str(tmp_path / f"stage area/d=2024-03-06/t_{i}")))
    events = [(RunEvent(run_id=f"r{i}", status="staged"), [p]) for i, p in enumerate(paths)]
    assert jobs.publish_staged(store, events, staged_keys=("",)) == [1, 2]
    got = sorted((r["family"], r["value"], r["load_seq"]) for r in store.stored_cells().collect())
    assert got == [("a b+c=d", "v0", 1), ("plain", "v1", 2)]


def test_resume_publishes_staged_runs_in_clock_order_once(spark, tmp_path, landing):
    staging = str(tmp_path / "staging")
    store = TableStore(spark, str(tmp_path / "table"), TABLE)
    job = _job(landing, staging)
    jobs.run_job(spark, job, store, FileTree(spark, landing), "2024-03-07 07:10:00", 7, "later", publish=False)
    jobs.run_job(spark, job, store, FileTree(spark, landing), "2024-03-07 06:10:00", 5, "earlier", publish=False)
    assert jobs.resume_staged_runs(store) == [1, 2]
    runs = {r["run_id"]: r for r in store.runs().collect()}
    assert runs["earlier"]["load_seq"] == 1 and runs["later"]["load_seq"] == 2
    assert runs["earlier"]["links"] and runs["later"]["links"]
    assert jobs.resume_staged_runs(store) == []
    assert sorted(r[0] for r in store.snapshot(10).select("ts").distinct().collect()) == [5, 7]


def test_missing_hour_folder_loads_nothing(spark, tmp_path, landing):
    staging = str(tmp_path / "staging")
    store = TableStore(spark, str(tmp_path / "table"), TABLE)
    result = jobs.run_job(spark, _job(landing, staging), store, FileTree(spark, landing), "2024-03-07 05:10:00", 5, "r")
    assert result.records == 0 and result.load_seq == 1
    assert store.snapshot(10).count() == 0


def test_compaction_and_resplit_after_linked_loads(spark, tmp_path, landing):
    staging = str(tmp_path / "staging")
    store = TableStore(spark, str(tmp_path / "table"), TABLE)
    job = _job(landing, staging)
    jobs.run_job(spark, job, store, FileTree(spark, landing), "2024-03-07 06:10:00", 5, "a")
    jobs.run_job(spark, job, store, FileTree(spark, landing), "2024-03-07 07:10:00", 7, "b")
    before = sorted(tuple(r) for r in store.snapshot(10).collect())
    stored_before = sorted(tuple(r) for r in store.stored_cells().collect())

    moved = jobs.resplit(store, ("", "15", "25"), "split")
    assert sorted(tuple(r) for r in moved.stored_cells().collect()) == stored_before
    reopened = TableStore(spark, store.root, TABLE).with_logged_start_keys()
    assert reopened.table.start_keys == ("", "15", "25")
    for r in moved.stored_cells(with_layout=True).collect():
        assert r["region"] == sum(1 for k in ("15", "25") if k.encode() <= r["row_key"].encode())

    jobs.compact(moved, 10, "compact")
    assert sorted(tuple(r) for r in moved.snapshot(10).collect()) == before
    assert {r[0] for r in moved.stored_cells().select("load_seq").distinct().collect()} == {3}


def test_command_line_run_and_resume(spark, tmp_path, landing):
    from widecell import cli

    defs = tmp_path / "defs"
    # Job definitions made up for the test, in the definition-table layout.
    spark.createDataFrame(
        [("market", landing, '[{"key": "d", "value": "-d 1 -h 0 -f yyyy-MM-dd", "type": "date"},'
          ' {"key": "h", "value": "-d 0 -h 1 -f HH", "type": "date"}, {"key": "p", "value": "market", "type": "text"}]',
          "\\t", ["uid", "categoryId", "ruleId", "prob"], "uid", "t", "-", False, True)],
        "job_name string, source_base string, source_segments string, delimiter string, "
        "columns_in_order array<string>, key_column string, table_name string, qualifier_separator string, "
        "has_header boolean, gzip boolean",
    ).write.parquet(str(defs / "load_jobs.parquet"))
    spark.createDataFrame(
        [("market", "cf", [("iab", "TEXT"), ("ruleId", "VALUE"), ("categoryId", "VALUE")], ("prob", "VALUE"), 1,
          str(tmp_path / "staging"), "")],
        "job_name string, family string, qualifier_parts array<struct<token:string,tag:string>>, "
        "value_part struct<token:string,tag:string>, files_per_region int, dest_base string, dest_segments string",
    ).write.parquet(str(defs / "job_families.parquet"))
    spark.createDataFrame([("t", "cf", 1, None, "SNAPPY")],
                          "table_name string, family string, max_versions int, ttl_seconds bigint, compression string",
                          ).write.parquet(str(defs / "table_families.parquet"))
    spark.createDataFrame([("t", 0, "")], "table_name string, region int, start_key string").write.parquet(
        str(defs / "region_bounds.parquet"))
    common = ["--definitions", str(defs), "--table-root", str(tmp_path / "table")]
    staged = cli.main(["run", *common, "--job", "market", "--as-of", "2024-03-07 06:10:00", "--landing", landing,
                       "--run-id", "cli-1", "--stage-only"], spark)
    assert staged["records"] == 6 and staged["load_seq"] is None
    assert cli.main(["resume", *common, "--table", "t"], spark) == {"published": [1]}


def test_file_report_counts_each_file_once(spark, tmp_path, landing):
    staging = str(tmp_path / "staging")
    store = TableStore(spark, str(tmp_path / "table"), TABLE)
    job = _job(landing, staging)
    jobs.run_job(spark, job, store, FileTree(spark, landing), "2024-03-07 06:10:00", 5, "a")
    jobs.run_job(spark, job, store, FileTree(spark, landing), "2024-03-07 07:10:00", 7, "b")
    report = store.file_report().collect()
    assert sum(r["rows"] for r in report) == store.stored_cells().count()
    assert all(r["files"] >= 1 and r["bytes"] > 0 for r in report)
    moved = jobs.resplit(store, ("", "5"), "split")
    after = moved.file_report().collect()
    assert len({r["folder"] for r in after}) == 1 and sum(r["rows"] for r in after) == sum(r["rows"] for r in report)


def test_resume_leaves_imported_staged_runs_alone(spark, tmp_path, landing):
    # A run log row made up for the test: a batch staged elsewhere, not as files here.
    imported = spark.createDataFrame(
        [("old", "market", dt_utc(2024, 3, 7, 5), 1, "staged", "d=2024-03-06/t_old", None)],
        "run_id string, job_name string, as_of timestamp, load_ts bigint, status string, staged_path string, "
        "load_seq bigint",
    )
    store = TableStore(spark, str(tmp_path / "table"), TABLE, imported_runs=imported)
    jobs.run_job(spark, _job(landing, str(tmp_path / "staging")), store, FileTree(spark, landing),
                 "2024-03-07 06:10:00", 5, "mine", publish=False)
    assert jobs.resume_staged_runs(store) == [1]
    assert [r["run_id"] for r in jobs.staged_runs(store)] == ["old"]


def dt_utc(*parts):
    import datetime as dt

    return dt.datetime(*parts, tzinfo=dt.timezone.utc)
