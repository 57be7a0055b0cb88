"""Loads that stop half-way, long logs, and folders with more than their own files."""

from __future__ import annotations

import os

import pytest

from tests.test_file_jobs import HOUR_LINES, SIBLING_LINES, TABLE, _write
from widecell.plans import jobs
from widecell.plans.catalog import Catalog
from widecell.plans.job_queries import backfill_clocks
from widecell.plans.store import RunEvent, TableStore
from widecell.sources.delimited import FileTree

WIDE = "row_key string, families map<string, array<struct<qualifier: string, ts: bigint, value: string>>>"
CLOCK = 1_709_791_800_000


def test_a_stopped_wide_row_load_is_recovered_whole(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "table"), TABLE)
    wide = spark.createDataFrame([("1a", {"cf": [("q", CLOCK, "v")]}), ("3b", {"seen": [("r", CLOCK, "w")]})], WIDE)
    with monkeypatch.context() as stopped:
        stopped.setattr(jobs, "publish_staged", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.load_wide_rows(store, wide, "wide-1", "2024-03-07 06:10:00")
    none_kept = spark.createDataFrame([], "batch string, row_key string, family string, qualifier string, ts long, value string, bucket int")
    assert jobs.restart_interrupted_loads(store, none_kept) == []
    assert len(jobs.resume_staged_runs(store)) == 1
    assert sorted(r["value"] for r in store.snapshot(CLOCK).collect()) == ["v", "w"]


def test_a_stopped_backfill_keeps_its_finished_passes(spark, tmp_path, monkeypatch):
    cat = Catalog(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    store = TableStore(spark, str(tmp_path / "table"), cat.table_spec("user_scores"))
    job, clocks, run_pass = cat.job("market_hourly"), backfill_clocks(hours=4), jobs._backfill_pass

    def stop_late(spark, job, store, lines, todo):
        return run_pass(spark, job, store, lines, todo) if clocks[0] in todo else 1 / 0

    with monkeypatch.context() as stopped:
        stopped.setattr(jobs, "_backfill_pass", stop_late)
        with pytest.raises(ZeroDivisionError):
            jobs.backfill(spark, job, store, cat.landing, clocks, clocks_at_once=2)
    assert store.runs().count() == 2
    assert jobs.backfill(spark, job, store, cat.landing, clocks, clocks_at_once=2) == [3, 4]
    assert sorted(r["load_seq"] for r in store.events().where("status = 'published'").collect()) == [1, 2, 3, 4]


def test_a_run_whose_batch_is_missing_stays_staged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "table"), TABLE)
    store.append_events([RunEvent(run_id="r", job_name="j", status="staged", staged_path="/nowhere")])
    none_kept = spark.createDataFrame([], "batch string, row_key string, family string, qualifier string, ts long, value string, bucket int")
    assert jobs.restart_interrupted_loads(store, none_kept) == []
    assert [r["status"] for r in store.runs().collect()] == ["staged"]


def test_events_after_a_large_append_sort_after_it(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "table"), TABLE)
    store.append_events([RunEvent(run_id=f"r{i}", job_name="j", publish=f"p{i}", load_seq=i + 1) for i in range(8760)])
    store.append_events([RunEvent(run_id="all", job_name="compaction", publish="whole", load_seq=8761, replaces=True)])
    assert store._visible_folders() == (["whole"], [], False)
    assert store._visible_folders(up_to_load=40)[0][:2] == ["p0", "p1"]


def test_a_folder_gives_its_own_files_only(spark, tmp_path):
    _write(str(tmp_path / "h=05/part-0.tsv.gz"), HOUR_LINES)
    alone = FileTree(spark, str(tmp_path)).read_folder("h=05/", ["uid", "c", "r", "p"], "\t").count()
    _write(str(tmp_path / "h=05/old=1/part-1.tsv.gz"), SIBLING_LINES)
    assert FileTree(spark, str(tmp_path)).read_folder("h=05/", ["uid", "c", "r", "p"], "\t").count() == alone > 0
