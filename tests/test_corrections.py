"""Erasing keys, reverting loads, exporting changes, codecs, key ranges, and loads that stop at any point.

All cells and records are made up for the tests.
"""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.test_file_jobs import HOUR_LINES, SIBLING_LINES, TABLE, _job, _write, landing
from widecell.operators.changes import apply_changes
from widecell.plans import jobs
from widecell.plans.store import TableStore
from widecell.sources.delimited import FileTree
from widecell.spec import FamilyRules, TableSpec

__all__ = ["landing"]
CELLS = "row_key string, family string, qualifier string, ts long, value string, load_seq long"
NOW, AS_OF = 1_709_791_800_000, "2024-03-07 06:10:00"
ROWS = [
    ("1a", "cf", "q", NOW - 3, "old", 1), ("1a", "cf", "q", NOW - 3, "new", 2), ("1a ", "cf", "q", NOW, "space", 2),
    ("2b", "seen", "r", NOW - 2, "x", 1), ("2b", "seen", "r", NOW - 2, "x", 1), ("é", "seen", "r", NOW, "y", 3), ("3c", "cf", "q", NOW, "z", 2),
]


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "table"), TABLE)
    jobs.take_over(store, spark.createDataFrame(ROWS, CELLS))
    return store


def cells(frame) -> Counter:
    return Counter(tuple(r) for r in frame.select("row_key", "family", "qualifier", "ts", "value").collect())


def files_with(folder: str, word: bytes) -> list[str]:
    paths = [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    return [p for p in paths if any(word in (v or b"") for v in pq.ParquetFile(p).read().to_pydict().get("row_key", []))]


def test_a_reverted_load_shows_what_it_had_replaced(spark, store):
    assert (("1a", "cf", "q", NOW - 3, "new")) in cells(store.snapshot(NOW))
    assert jobs.revert_load(store, 2, "bad files") and not jobs.revert_load(store, 2)
    assert cells(store.snapshot(NOW)) == Counter([r[:5] for r in ROWS if r[5] != 2][:2] + [ROWS[5][:5]])
    assert store.last_load_seq() == 3
    assert store.runs().where("status = 'reverted'").select("load_seq", "note").collect() == [(2, "bad files")]
    # Time travel still shows the table as it read then; a later compaction merges loads for good.
    assert ("3c", "cf", "q", NOW, "z") in cells(store.snapshot(NOW, up_to_load=2))
    jobs.compact(store, NOW, "compaction")
    with pytest.raises(ValueError):
        jobs.revert_load(store, 1)
    with pytest.raises(ValueError):
        jobs.revert_load(store, 99)


def test_exports_bring_a_copy_up_to_date(spark, tmp_path, store):
    copy = store.snapshot(NOW).limit(0)
    steps = [
        lambda: None, lambda: jobs.revert_load(store, 2), lambda: jobs.compact(store, NOW, "compaction"),
        lambda: jobs.publish_cells(store, spark.createDataFrame([("4d", "cf", "q", NOW, "late", 0, 0)], CELLS.replace("load_seq long", "bucket int, batch_index int")), [jobs.RunEvent(run_id="more")]),
    ]
    changed = []
    for i, step in enumerate(steps):
        step()
        at = NOW + 90 * 86_400_000 * (i == 3)  # by the last export, old cells of one family have expired
        changes = jobs.export_changes(store, "mirror", at, str(tmp_path / f"export-{i}"))
        changed.append(changes.count())
        copy = apply_changes(copy, changes)
        assert cells(copy) == cells(store.snapshot(at))
    assert changed[0] == 5 and changed[2] == 0 and changed[3] > 0


def test_each_family_has_its_own_codec(spark, tmp_path):
    table = TableSpec("t", (FamilyRules("cf", 1, None, "GZIP"), FamilyRules("seen", 3, None, "NONE"), FamilyRules("m", 3, None, "SNAPPY")), ("", "2"))
    store = TableStore(spark, str(tmp_path), table)
    jobs.take_over(store, spark.createDataFrame([*ROWS, ("k", "m", "q", 1, "v", 1), ("k", "dropped", "q", 1, "v", 1)], CELLS))
    want = {"cf": "GZIP", "seen": "UNCOMPRESSED", "m": "SNAPPY", "dropped": "SNAPPY"}
    found = {}
    for d, _, names in os.walk(tmp_path / "cells"):
        for name in names:
            if name.endswith(".parquet"):
                family = d.split("family=")[1].split("/")[0]
                found.setdefault(family, set()).add(pq.ParquetFile(os.path.join(d, name)).metadata.row_group(0).column(0).compression)
    assert found == {family: {codec} for family, codec in want.items()}


def test_key_ranges_reach_the_scan(spark, store):
    ranged = store.stored_cells(start_key="1a ", stop_key="3")
    assert cells(ranged) == Counter(r[:5] for r in ROWS if "1a " <= r[0] < "3")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(row_key" in pushed and "LessThan(row_key" in pushed


@pytest.mark.parametrize("stop", ["write_quarantine", "stage_batch", "publish_staged"])
def test_a_stopped_run_can_be_repeated_under_its_id(spark, tmp_path, landing, monkeypatch, stop):
    store = TableStore(spark, str(tmp_path / "table"), TABLE)
    job, source = _job(landing, str(tmp_path / "staging")), FileTree(spark, landing)
    wide = spark.createDataFrame([("1a", {"cf": [("q", NOW, "v")]})], "row_key string, families map<string, array<struct<qualifier: string, ts: bigint, value: string>>>")
    step = getattr(jobs, stop)

    def stopped(*args, **kwargs):
        if stop != "publish_staged":
            step(*args, **kwargs)  # what it wrote stays behind
        raise InterruptedError

    def load() -> None:
        jobs.run_job(spark, job, store, source, AS_OF, NOW, "run")
        jobs.load_wide_rows(store, wide, "wide", AS_OF)

    with monkeypatch.context() as patch:
        patch.setattr(jobs, stop, stopped)
        for attempt in (lambda: jobs.run_job(spark, job, store, source, AS_OF, NOW, "run"), lambda: jobs.load_wide_rows(store, wide, "wide", AS_OF)):
            with pytest.raises(InterruptedError):
                attempt()
    if stop == "publish_staged":
        assert len(jobs.resume_staged_runs(store)) == 2
    else:
        load()
    assert store.stored_cells().count() == 9 and jobs.resume_staged_runs(store) == []


def test_late_files_load_once_wherever_a_run_stops(spark, tmp_path, landing, monkeypatch):
    store = TableStore(spark, str(tmp_path / "table"), TABLE)
    job, source = _job(landing, str(tmp_path / "staging")), FileTree(spark, landing)
    late = spark.createDataFrame([("d=2024-03-06/h=06/p=market/part-2.tsv.gz",)] * 2, "path string")
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "publish_staged", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.catch_up_files(spark, job, store, source, late, AS_OF, NOW, "late-1")
    assert len(jobs.resume_staged_runs(store)) == 1
    assert jobs.catch_up_files(spark, job, store, source, late, AS_OF, NOW + 1, "late-2") is None
    assert store.stored_cells().count() == 2


def test_backfill_reads_real_folders(spark, tmp_path, landing):
    _write(f"{landing}/d=2024-03-06/h=06/p=market/old=1/part-9.tsv.gz", HOUR_LINES)  # a subfolder is not part of its folder
    store = TableStore(spark, str(tmp_path / "table"), TABLE)
    clocks = [f"2024-03-07 0{h}:10:00" for h in (5, 6, 7)]  # nothing landed for the first
    loads = jobs.backfill(spark, _job(landing, str(tmp_path / "staging")), store, FileTree(spark, landing), clocks)
    assert loads == [1, 2, 3]
    counts = {r["load_seq"]: r["count"] for r in store.stored_cells().groupBy("load_seq").count().collect()}
    assert counts == {2: 8, 3: 2 * len(SIBLING_LINES)}
    events = store.events().select("event_ms", "status", "load_seq").orderBy("event_ms").collect()
    assert [e["load_seq"] for e in events if e["status"] == "published"] == loads
    assert len(os.listdir(tmp_path / "table/log")) >= 4  # every hour is published by itself


def test_a_broken_job_does_not_stop_the_others(spark, tmp_path, landing):
    specs = {name: replace(_job(landing, f"{tmp_path}/{name}"), name=name) for name in ("a", "b", "c", "d")}
    specs["c"] = replace(specs["c"], key_column="missing")
    del specs["d"]
    one, plain = (TableStore(spark, str(tmp_path / t), TABLE) for t in ("one", "plain"))
    source = FileTree(spark, landing)
    outcomes = jobs.run_all(spark, "dbca", specs.__getitem__, {"b": ["cf: bad_dest"]}, {"t": one}, source, AS_OF, NOW)
    assert outcomes == {"a": "published", "b": "refused", "c": "failed", "d": "failed"}
    jobs.run_job(spark, specs["a"], plain, source, AS_OF, NOW, "run")
    assert cells(one.stored_cells()) == cells(plain.stored_cells())
    notes = {r["job_name"]: r["note"] for r in one.runs().where("status in ('refused', 'failed')").collect()}
    assert notes.keys() == {"b", "c", "d"} and notes["b"] == "cf: bad_dest" and "missing" in notes["c"]
