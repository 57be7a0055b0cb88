"""Typed events loaded as cells at their own times."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.test_file_jobs import TABLE
from widecell.operators.cells import event_cells
from widecell.plans import jobs
from widecell.plans.store import TableStore

CLOCK = "2024-03-07 06:10:00"
CLOCK_MS = 1_709_791_800_000


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp"])
@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_events_load_once_at_their_own_times(spark, tmp_path, kind, zone):
    at = dt.datetime(2024, 3, 7, 6, 9, 59, 999_999, None if kind == "timestamp_ntz" else dt.timezone.utc)
    early = at.replace(year=1969, month=12, day=31)
    rows = [
        (-7, "view", at, ""), (-7, "view", at, ""), (8, None, at, "x"),
        (None, "view", at, "no user"), (9, "view", None, "no time"), (9, "view", at, None),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        schema = f"user_id long, event_type string, ts {kind}, props string"
        events = spark.createDataFrame(rows, schema)
        times = event_cells(spark.createDataFrame([(1, "a", early, "x")], schema), "seen").select("ts").first()
        store = TableStore(spark, str(tmp_path / "table"), TABLE)
        first = jobs.load_cells(store, event_cells(events, "seen"), "events", "run-1", CLOCK)
        once = sorted(map(tuple, store.snapshot(CLOCK_MS).collect()))
        jobs.load_cells(store, event_cells(events, "seen"), "events", "run-2", CLOCK)
        twice = sorted(map(tuple, store.snapshot(CLOCK_MS).collect()))
        aside = sorted(r["reason"] for r in spark.read.parquet(f"{store.root}/quarantine/run-1").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert times[0] == -64_200_001  # rounded down
    assert (first.records, first.set_aside, first.cells) == (6, 3, 3)
    assert aside == ["null_key", "null_ts", "null_value"]
    assert once == twice == [("-7", "seen", "event-view", CLOCK_MS - 1, ""), ("8", "seen", "event-null", CLOCK_MS - 1, "x")]
