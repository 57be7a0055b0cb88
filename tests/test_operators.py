"""Operators on small rows built here: golden cases and edge cases."""

from __future__ import annotations

import bisect
import gzip
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import folder
from widecell.functions.columns import bucket_of, composite_qualifier, region_of
from widecell.functions.paths import resolve_path
from widecell.operators import cells as cell_ops
from widecell.operators import layout, retention
from widecell.sinks import files
from widecell.sources.delimited import read_delimited_files, records_from_lines
from widecell.spec import FamilyRules, Part, SpecError, TableSpec, files_to_buckets

START_KEYS = ["", "2", "4", "6", "8"]


def test_region_and_bucket_golden(spark):
    keys = ["1", "10", "19999", "2", "20", "399", "4", "8", "9", "Z", "é"]
    df = spark.createDataFrame([(k,) for k in keys], "row_key string")
    out = df.select("row_key", region_of(F.col("row_key"), START_KEYS).alias("region"),
                    bucket_of(F.col("row_key"), 3).alias("bucket")).collect()
    got = {r["row_key"]: (r["region"], r["bucket"]) for r in out}
    assert [got[k][0] for k in keys] == [0, 0, 0, 1, 1, 1, 2, 4, 4, 4, 4]
    assert [got[k][1] for k in keys] == [1, 0, 1, 2, 0, 2, 2, 1, 2, 2, 1]


def test_region_of_null_key_stays_null(spark):
    df = spark.createDataFrame([(None,)], "row_key string")
    assert df.select(region_of(F.col("row_key"), START_KEYS)).first()[0] is None


@settings(max_examples=25, deadline=None)
@given(
    keys=st.lists(st.text(min_size=1, max_size=4), min_size=1, max_size=12, unique=True),
    probes=st.lists(st.text(max_size=5), min_size=1, max_size=20),
)
def test_region_of_agrees_with_bisect_on_bytes(spark, keys, probes):
    starts = [""] + sorted({k for k in keys if k}, key=lambda k: k.encode("utf-8"))
    raw = [k.encode("utf-8") for k in starts[1:]]
    df = spark.createDataFrame([(p,) for p in probes], "row_key string")
    got = [r[0] for r in df.select(region_of(F.col("row_key"), starts)).collect()]
    want = [bisect.bisect_right(raw, p.encode("utf-8")) for p in probes]
    assert got == want


def test_string_order_is_unsigned_utf8(spark):
    values = ["", "1", "10", "9", "Z", "a", "é", "～", "\U0001f600"]
    df = spark.createDataFrame([(v,) for v in reversed(values)], "v string")
    assert [r[0] for r in df.orderBy("v").collect()] == values


def test_files_per_region_cap_and_reject():
    with pytest.raises(SpecError):
        files_to_buckets(0)
    assert files_to_buckets(1) == 1
    assert files_to_buckets(100) == 32


def test_bucket_is_stable_for_a_key(spark):
    df = spark.createDataFrame([("k1", "cf"), ("k1", "seen"), ("k2", "cf")], "row_key string, family string")
    out = layout.assign_bucket(df, {"cf": 3, "seen": 3}).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r["row_key"], set()).add(r["bucket"])
    assert all(len(v) == 1 for v in by_key.values())


def test_qualifier_prints_null_and_does_not_escape(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a-b", "c", "x"), ("a", "b-c", "x")], "p1 string, p2 string, p3 string")
    parts = [Part("p1", "VALUE"), Part("p2", "VALUE"), Part("p3", "VALUE")]
    q = [r[0] for r in df.select(composite_qualifier(parts[:3], "-")).collect()]
    assert q[0] == "a-null-b"
    two = [r[0] for r in df.select(composite_qualifier(parts[:2], "-")).collect()]
    assert two[1] == two[2] == "a-b-c"


def test_text_part_is_constant_and_config_order_counts(spark):
    # Made-up record for the test.
    rec = spark.createDataFrame([("1000000005624220581", "100", "5", "0.6")], "uid string, categoryId string, ruleId string, prob string")
    from widecell.spec import FamilySpec

    fams = [
        FamilySpec("cf", (Part("iab", "TEXT"), Part("ruleId", "VALUE"), Part("categoryId", "VALUE")), Part("prob", "VALUE")),
        FamilySpec("seen", (Part("categoryId", "VALUE"),), Part("seen", "TEXT")),
    ]
    cells = cell_ops.fan_out_families(rec, "uid", fams, "-").collect()
    assert {(c["family"], c["qualifier"], c["value"]) for c in cells} == {("cf", "iab-5-100", "0.6"), ("seen", "100", "seen")}


def test_unknown_tag_is_rejected():
    with pytest.raises(SpecError):
        Part("iab", "text")


def test_flatten_then_group_round_trips(spark):
    cells = spark.createDataFrame(
        [("k", "cf", "q1", 2, "a"), ("k", "cf", "q1", 2, "b"), ("k", "cf", "q1", 2, "b"), ("k", "x", "q", 1, None),
         ("j", "cf", "é", 5, "v")],
        "row_key string, family string, qualifier string, ts bigint, value string",
    )
    back = cell_ops.flatten_wide_rows(cell_ops.group_wide_rows(cells))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, cells.collect()), key=str)


def test_keep_table_families_is_exact(spark):
    cells = spark.createDataFrame([("k", "cf"), ("k", "CF"), ("k", "x")], "row_key string, family string")
    assert [r["family"] for r in cell_ops.keep_table_families(cells, ["cf"]).collect()] == ["cf"]


def test_encode_round_trip(spark):
    cells = spark.createDataFrame([("ké", "cf", "", 1, "ü")], "row_key string, family string, qualifier string, ts bigint, value string")
    enc = cell_ops.encode_cells(cells).first()
    assert enc["row_key"] == "ké".encode() and enc["qualifier"] == b""
    assert enc["value"] == "ü".encode() and (enc["family"], enc["ts"]) == ("cf", 1)


TABLE = TableSpec("t", (FamilyRules("cf", 1, 10), FamilyRules("seen", 2, None)), ("",))


def _cells(spark, rows):
    return spark.createDataFrame(rows, "row_key string, family string, qualifier string, ts bigint, value string, load_seq bigint")


def test_version_limit_keeps_greatest_value_on_tied_ts(spark):
    rows = [("k", "cf", "q", 1, "a", 1), ("k", "cf", "q", 2, "b", 1), ("k", "cf", "q", 2, "c", 1)]
    got = retention.retain_versions(_cells(spark, rows), TABLE).collect()
    assert [(r["ts"], r["value"]) for r in got] == [(2, "c")]
    two = TableSpec("t", (FamilyRules("cf", 2, None),), ("",))
    got2 = sorted((r["ts"], r["value"]) for r in retention.retain_versions(_cells(spark, rows), two).collect())
    assert got2 == [(1, "a"), (2, "c")]


def test_later_load_replaces_then_version_limit(spark):
    rows = [("k", "cf", "q", 5, "z", 1), ("k", "cf", "q", 5, "a", 2)]
    assert retention.latest_per_coordinate(_cells(spark, rows)).first()["value"] == "a"
    rows = [("k", "cf", "q", 5, "z", 1), ("k", "cf", "q", 4, "a", 2)]
    got = retention.retain_versions(_cells(spark, rows), TABLE).collect()
    assert [(r["ts"], r["value"]) for r in got] == [(5, "z")]


def test_ttl_limit_is_inclusive(spark):
    rows = [("k", "cf", "q", 9_999, "a", 1), ("k", "cf", "q", 10_000, "b", 1), ("k", "cf", "q", 30_000, "c", 1)]
    kept = sorted(r["ts"] for r in retention.expire_ttl(_cells(spark, rows), TABLE, 20_000).collect())
    assert kept == [10_000, 30_000]


def test_merging_the_same_batch_twice_changes_only_load_seq(spark):
    existing = _cells(spark, [("k", "cf", "q", 5, "z", 1), ("j", "seen", "q", 1, "x", 2)])
    batch = existing.drop("load_seq").limit(1)
    once = retention.merge_batch(existing, batch, 3)
    twice = retention.merge_batch(once, batch, 4)
    assert sorted(map(tuple, once.drop("load_seq").collect())) == sorted(map(tuple, twice.drop("load_seq").collect()))


def test_snapshot_collapses_repeats_before_its_first_shuffle(spark):
    rows = [("k", "cf", "q", 5, "z", 1)]
    plan = retention.read_snapshot(_cells(spark, rows), TABLE, 20_000)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 2 and "partial_max" in plan
    assert "Python" not in plan and "BatchEvalPython" not in plan


CLOCK = "2017-03-02 05:34:55"


@pytest.mark.parametrize(
    "base,segs,clock,want",
    [
        ("/r", '[{"key": "p", "value": "market", "type": "text"}]', CLOCK, "/r/p=market/"),
        ("/r/", '[{"key": "", "value": "market", "type": "text"}]', CLOCK, "/r/market/"),
        ("/r", '[{"key": "d", "value": "-d 1 -h 0 -f yyyy-MM-dd", "type": "date"}]', CLOCK, "/r/d=2017-03-01/"),
        (
            "/r",
            '[{"key": "d", "value": "-d 1 -h 0 -f yyyy-MM-dd", "type": "date"},'
            ' {"key": "h", "value": "-d 0 -h 1 -f HH", "type": "DATE"}, {"key": "p", "value": "market", "type": "text"}]',
            "2017-03-02 01:34:55",
            "/r/d=2017-03-01/h=00/p=market/",
        ),
        (
            "/r",
            '[{"key": "d", "value": "-d 1 -h 0 -f yyyy-MM-dd", "type": "date"},'
            ' {"key": "h", "value": "-d  0   -h 1 -f HH", "type": "date"}, {"key": "p", "value": "market", "type": "text"}]',
            "2017-03-02 00:10:00",
            "/r/d=2017-03-01/h=23/p=market/",
        ),
        ("/r", '[{"key": "d", "value": "", "type": "date"}]', "2017-03-02 00:10:00", "/r/d=2017-03-02/"),
        ("/r", '[{"key": "d", "type": "date"}]', "2017-03-02 00:10:00", "/r/d=2017-03-02/"),
        ("/r", '[{"key": "d", "type": "text"}]', CLOCK, None),
        ("/r", '[{"key": "d", "value": "-d 0 -h 0 -f DDD", "type": "date"}]', "2017-03-02 00:10:00", "/r/d=061/"),
        ("/r", "", CLOCK, "/r/"),
        ("/r", "[]", CLOCK, "/r/"),
        ("/r", None, CLOCK, "/r/"),
        ("/r", '[{"key": "h", "value": "-h 1 -f HH", "type": "date"}]', CLOCK, None),
        ("/r", '[{"key": "h", "value": "-d x -h 1 -f HH", "type": "date"}]', CLOCK, None),
        (None, "[]", CLOCK, None),
    ],
)
def test_path_templates(spark, base, segs, clock, want):
    if want is None:
        with pytest.raises(ValueError, match="does not resolve"):
            resolve_path(spark, base, segs, clock)
    else:
        assert resolve_path(spark, base, segs, clock) == want


# Delimited lines, including the odd ones the reader must handle; made up for the test.
LINES = [
    "1\t100\t5\t0.6",
    "2\t\t5\t0.1",
    "3\t100",
    "4\t1\t2\t3\t4",
    "",
    "   ",
    "#5\t1\t2\t3",
    '"12"\t"x\ty"\t3\t4',
    "x\ty\tz\t0.6\r",
    " 7 \tcaté\t１０１\t.5",
]
EXPECTED = [
    ("1", "100", "5", "0.6"),
    ("2", None, "5", "0.1"),
    ("3", "100", None, None),
    ("4", "1", "2", "3"),
    ("#5", "1", "2", "3"),
    ("12", "x\ty", "3", "4"),
    ("x", "y", "z", "0.6"),
    (" 7 ", "caté", "１０１", ".5"),
]
COLS = ["uid", "categoryId", "ruleId", "prob"]


def _line_table(spark, name, lines, repeat_first=False):
    rows = [(name, i + 1, line) for i, line in enumerate(lines)]
    if repeat_first:
        rows.append(rows[0])
    return spark.createDataFrame(rows, "path string, line_no bigint, line string")


def _key(row):
    return tuple((x is None, x or "") for x in row)


def test_line_parser_rules(spark):
    recs = records_from_lines(_line_table(spark, "a.tsv", LINES, repeat_first=True), COLS, "\t")
    assert sorted((tuple(r)[1:] for r in recs.collect()), key=_key) == sorted(EXPECTED, key=_key)


def test_header_skips_first_nonblank_line_only(spark):
    lines = ["", "uid,categoryId,ruleId,prob", "1,2,3,0,7", "uid,categoryId,ruleId,prob", '1,"",3,4']
    recs = records_from_lines(_line_table(spark, "w.csv", lines), COLS, ",", header=True).collect()
    want = [("1", "2", "3", "0"), ("uid", "categoryId", "ruleId", "prob"), ("1", None, "3", "4")]
    assert sorted((tuple(r)[1:] for r in recs), key=_key) == sorted(want, key=_key)


def test_file_reader_and_line_parser_agree(spark, tmp_path):
    plain = tmp_path / "land" / "a.tsv"
    plain.parent.mkdir()
    body = "\n".join(LINES) + "\n"
    plain.write_text(body, encoding="utf-8")
    with gzip.open(tmp_path / "land" / "b.tsv.gz", "wt", encoding="utf-8") as f:
        f.write(body)
    from_files = read_delimited_files(spark, str(tmp_path / "land"), COLS, "\t", root=str(tmp_path / "land")).collect()
    files_rows = sorted((os.path.basename(r["path"]), *tuple(r)[1:]) for r in from_files)
    table = _line_table(spark, "a.tsv", LINES).unionByName(_line_table(spark, "b.tsv.gz", LINES))
    from_lines = sorted((r["path"], *tuple(r)[1:]) for r in records_from_lines(table, COLS, "\t").collect())
    assert sorted(files_rows, key=_key) == sorted(from_lines, key=_key)


def test_derived_start_keys_balance_regions(spark):
    keys = spark.range(0, 5000).select(F.format_string("%07d", (F.col("id") * 7919) % 100003).alias("row_key"))
    starts = layout.derive_start_keys(keys, 8)
    assert starts[0] == "" and len(starts) == 8
    counts = layout.assign_region(keys.distinct(), starts).groupBy("region").count().collect()
    total = sum(r["count"] for r in counts)
    assert all(total / 16 <= r["count"] <= 3 * total / 16 for r in counts)


def test_region_splits_settle_under_limit(spark):
    cells = spark.createDataFrame([(f"k{i % 37:03d}",) for i in range(2000)] + [("hot",)] * 900, "row_key string")
    out = layout.plan_region_splits(cells, [""], 200).orderBy("region").collect()
    keys = [r["start_key"] for r in out]
    assert keys[0] == "" and keys == sorted(keys, key=lambda k: k.encode())
    assert sum(r["cells"] for r in out) == 2900
    routed = layout.assign_region(cells, keys).groupBy("region").agg(F.countDistinct("row_key").alias("n"), F.count("*").alias("c"))
    assert all(r["c"] <= 200 or r["n"] == 1 for r in routed.collect())


def test_start_keys_rank_all_keys(spark):
    keys = spark.range(450_000).select(F.format_string("%07d", "id").alias("row_key"))
    assert layout.derive_start_keys(keys, 3) == ["", "0150000", "0300000"]
    assert layout.derive_start_keys(keys.limit(2), 3) == ["", "0000000", "0000001"]


def test_a_hot_slot_is_written_by_several_tasks(spark, tmp_path):
    cells = spark.range(20_000).select(
        F.when(F.col("id") % 10 < 5, "hot").otherwise(F.col("id").cast("string")).alias("row_key"),
        F.lit("cf").alias("family"), F.col("id").cast("string").alias("qualifier"), F.lit(1).alias("ts"), F.lit("v").alias("value"),
        F.lit(0).alias("region"), F.lit(0).alias("bucket"),
    )
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would else share a task
    try:
        files.write_sorted_files(cells, str(tmp_path / "cells"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    found = files.read_sorted_files(spark, str(tmp_path / "cells"), with_position=True)
    assert found.where("row_key = 'hot'").select("file").distinct().count() > 2
    by_file = {}
    for r in found.orderBy("file", "position").collect():
        by_file.setdefault(r["file"], []).append((r["row_key"], r["qualifier"]))
    assert all(rows == sorted(rows) for rows in by_file.values()) and sum(map(len, by_file.values())) == 20_000


def test_numbering_splits_a_hot_group_and_stays_exact(spark):
    rows = [("hot", i % 97, i) for i in range(3000)] + [(f"g{i % 5}", i, i) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, k int, v int")
    out = layout.number_within(df, ["g"], [F.col("k"), F.col("v")])
    got = {}
    for r in out.collect():
        got.setdefault(r["g"], []).append((r["index"], r["k"], r["v"]))
    for g, items in got.items():
        items.sort()
        assert [i for i, _, _ in items] == list(range(len(items)))
        assert [(k, v) for _, k, v in items] == sorted((k, v) for _, k, v in items)


def test_region_of_with_many_regions_agrees_with_bisect(spark):
    import random

    rnd = random.Random(7)
    starts = [""] + sorted({"".join(rnd.choice("0123456789ab") for _ in range(rnd.randint(1, 5))) for _ in range(700)},
                          key=lambda k: k.encode())
    probes = ["".join(rnd.choice("0123456789abz") for _ in range(rnd.randint(0, 6))) for _ in range(3000)] + starts
    raw = [k.encode() for k in starts[1:]]
    df = spark.createDataFrame([(p,) for p in probes], "row_key string")
    got = [r[0] for r in df.select(region_of(F.col("row_key"), starts)).collect()]
    assert got == [bisect.bisect_right(raw, p.encode()) for p in probes]
