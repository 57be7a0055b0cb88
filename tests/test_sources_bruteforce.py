"""Queries over landed lines against a plain-Python reading of the same lines.

The reference reader here follows the stated rules line by line with the
``csv`` module; job results are then rebuilt from its records and read with
the reference snapshot SQL in DuckDB.
"""

from __future__ import annotations

import csv
from collections import Counter
from functools import lru_cache

import pandas as pd
import pytest

from tests.conftest import duck, folder, norm
from tests.plain_paths import plain_path
from widecell.plans import cell_queries, job_queries, source_queries
from widecell.plans import table_sql

COLS = ("uid", "categoryId", "ruleId", "prob")


@lru_cache(maxsize=8)
def _lines(path: str) -> pd.DataFrame:
    return pd.read_parquet(f"{path}/score_lines.parquet")


def py_records(lines: pd.DataFrame, delim: str, header: bool) -> list[tuple]:
    """Records by the reader's rules: one per non-blank line, header skipped, short rows padded."""
    out = []
    df = lines.drop_duplicates(["path", "line_no"]).sort_values(["path", "line_no"])
    for path, g in df.groupby("path", sort=False, observed=True):
        seen_first = False
        for line in g["line"]:
            if line.endswith("\r"):
                line = line[:-1]
            if all(ord(c) <= 32 for c in line):
                continue
            if header and not seen_first:
                seen_first = True
                continue
            seen_first = True
            row = next(csv.reader([line], delimiter=delim, quotechar='"', strict=False))
            row = (row + [None] * 4)[:4]
            out.append((path, *[None if x in (None, "") else x for x in row]))
    return out


def feed(path: str, suffix: str, delim: str, header: bool) -> list[tuple]:
    lines = _lines(path)
    return py_records(lines[lines.path.str.endswith(suffix)], delim, header)


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "query,suffix,delim,header",
    [
        (source_queries.scan_delimited, ".tsv", "\t", False),
        (source_queries.scan_with_header, ".csv", ",", True),
        (source_queries.scan_gzip, ".tsv.gz", "\t", False),
    ],
)
def test_scans_match_plain_reader(spark, scale, query, suffix, delim, header):
    path = folder(scale)
    assert spark_rows(query(spark, path)) == Counter(feed(path, suffix, delim, header))


def _folder_records(path, folder_rel):
    return [r for r in feed(path, ".tsv.gz", "\t", False) if r[0].rsplit("/", 1)[0] + "/" == folder_rel]


@pytest.mark.parametrize("scale", SCALES)
def test_folder_scans_read_only_their_folder(spark, scale):
    path = folder(scale)
    got = spark_rows(source_queries.scan_text_partition(spark, path))
    assert got == Counter(_folder_records(path, "d=2024-03-06/h=05/p=market/"))
    got = spark_rows(source_queries.scan_relative_partition(spark, path))
    assert got == Counter(_folder_records(path, "d=2024-03-06/h=23/p=market/"))


@pytest.mark.parametrize("scale", SCALES)
def test_set_aside_records(spark, scale):
    path = folder(scale)
    recs = feed(path, ".tsv", "\t", False) + feed(path, ".tsv.gz", "\t", False) + feed(path, ".csv", ",", True)
    want = Counter()
    for r in recs:
        reason = "null_key" if r[1] in (None, "") else ("null_value" if r[4] is None else None)
        if reason:
            want[(*r, reason)] += 1
    assert spark_rows(source_queries.validate_source_records(spark, path)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_fan_out_and_qualifiers(spark, scale):
    path = folder(scale)
    recs = feed(path, ".tsv.gz", "\t", False)
    want = Counter()
    for _, uid, cat, rule, prob in recs:
        want[(uid, "cf", f"iab-{rule if rule is not None else 'null'}-{cat if cat is not None else 'null'}", prob)] += 1
        want[(uid, "seen", cat if cat is not None else "null", "seen")] += 1
    assert spark_rows(cell_queries.fan_out_families(spark, path)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_qualifier_collisions(spark, scale):
    path = folder(scale)
    recs = feed(path, ".tsv", "\t", False) + feed(path, ".tsv.gz", "\t", False)
    pairs, counts = {}, Counter()
    for _, _, cat, rule, _ in recs:
        q = f"iab-{rule if rule is not None else 'null'}-{cat if cat is not None else 'null'}"
        pairs.setdefault(q, set()).add((rule, cat))
        counts[q] += 1
    want = Counter({(q, len(p), counts[q]): 1 for q, p in pairs.items() if len(p) > 1})
    assert spark_rows(job_queries.qualifier_collision_report(spark, path)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_key_estimates_within_error(spark, scale):
    path = folder(scale)
    exact = {}
    for p, uid, *_ in feed(path, ".tsv.gz", "\t", False):
        d = p.split("/")[0][2:]
        h = p.split("/")[1][2:]
        e = exact.setdefault((d, h), [0, set()])
        e[0] += 1
        if uid is not None:
            e[1].add(uid)
    got = {(r["d"], r["h"]): (r["records"], r["approx_keys"]) for r in source_queries.approx_distinct_row_keys(spark, path).collect()}
    assert set(got) == set(exact)
    for k, (n, keys) in exact.items():
        assert got[k][0] == n
        assert abs(got[k][1] - len(keys)) <= 0.15 * len(keys)


@pytest.mark.parametrize("scale", SCALES)
def test_run_audit(spark, scale):
    path = folder(scale)
    recs = _folder_records(path, "d=2024-03-06/h=05/p=market/")
    bad = sum(1 for r in recs if r[1] is None or r[4] is None)
    got = {r["family"]: r for r in job_queries.load_run_audit(spark, path).collect()}
    for fam in ("cf", "seen"):
        assert got[fam]["records"] == len(recs) and got[fam]["set_aside"] == bad
        assert got[fam]["cells"] == len(recs) - bad


def _load_cells(recs, families, load_ts):
    out = []
    for _, uid, cat, rule, prob in recs:
        if uid in (None, "") or prob is None:
            continue
        if "cf" in families:
            out.append((uid, "cf", f"iab-{rule if rule is not None else 'null'}-{cat if cat is not None else 'null'}", load_ts, prob))
        if "seen" in families:
            out.append((uid, "seen", cat if cat is not None else "null", load_ts, "seen"))
    return out


def _snapshot_with(path, new_cells, load_seq, as_of_ms):
    con = duck(path)
    frame = pd.DataFrame(new_cells, columns=["row_key", "family", "qualifier", "ts", "value"])
    frame["load_seq"] = load_seq
    con.register("new_cells", frame)
    cells = "SELECT row_key, family, qualifier, ts, value, load_seq FROM table_cells UNION ALL SELECT * FROM new_cells"
    sql = table_sql._cols(table_sql._visible(cells, str(as_of_ms)))
    return Counter(tuple(norm(x) for x in r) for r in con.sql(sql).fetchall())


@pytest.mark.parametrize("scale", SCALES)
def test_market_job_end_to_end(spark, scale):
    path = folder(scale)
    recs = _folder_records(path, "d=2024-03-06/h=05/p=market/")
    want = _snapshot_with(path, _load_cells(recs, ("cf", "seen"), 1709791800000), 49, 1709791800000)
    assert spark_rows(job_queries.run_load_job(spark, path)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_web_job_end_to_end(spark, scale):
    path = folder(scale)
    lines = _lines(path)
    recs = [r for r in py_records(lines[lines.path.str.endswith(".csv")], ",", True)
            if r[0].startswith("d=2024-03-06/h=05/p=web/")]
    want = _snapshot_with(path, _load_cells(recs, ("cf",), 1709791800000), 49, 1709791800000)
    assert spark_rows(job_queries.run_web_job(spark, path)) == want


def _py_snapshot(path, loads, as_of_ms, table="user_scores", imported=True):
    """Reference read over table_cells (optional) plus ``loads``: a list of (load_seq, cells)."""
    con = duck(path)
    rows = [(*c, seq) for seq, cells in loads for c in cells]
    frame = pd.DataFrame(rows, columns=["row_key", "family", "qualifier", "ts", "value", "load_seq"])
    frame = frame.astype({"ts": "int64", "load_seq": "int64"})
    con.register("new_cells", frame)
    base = "SELECT row_key, family, qualifier, ts, value, load_seq FROM table_cells UNION ALL " if imported else ""
    sql = table_sql._cols(table_sql._visible(base + "SELECT * FROM new_cells", str(as_of_ms), table))
    return Counter(tuple(norm(x) for x in r) for r in con.sql(sql).fetchall())


def _qual(*parts, sep="-"):
    return sep.join("null" if p is None else p for p in parts)


@pytest.mark.parametrize("scale", SCALES)
def test_app_job_end_to_end(spark, scale):
    path = folder(scale)
    recs = [r for r in feed(path, ".tsv", "\t", False) if r[0].startswith("d=2024-03-06/h=05/p=app/")]
    cells = [(u, "cf", _qual("iab", c, r), 1709791800000, p) for _, u, c, r, p in recs if u not in (None, "") and p is not None]
    assert spark_rows(job_queries.run_app_job(spark, path)) == _py_snapshot(path, [(49, cells)], 1709791800000)


@pytest.mark.parametrize("scale", SCALES)
def test_full_reload_end_to_end(spark, scale):
    path = folder(scale)
    recs = _folder_records(path, "d=2024-03-06/h=05/p=market/")
    cells = [(u, "cf", _qual("iab", r, c), 1709856000000, p) for _, u, c, r, p in recs if u not in (None, "") and p is not None]
    assert spark_rows(job_queries.run_full_reload_job(spark, path)) == _py_snapshot(path, [(49, cells)], 1709856000000)


@pytest.mark.parametrize("scale", SCALES)
def test_category_index_end_to_end(spark, scale):
    path = folder(scale)
    recs = _folder_records(path, "d=2024-03-06/h=05/p=market/")
    cells = [(c, "u", _qual(u, r, sep=":"), 1709791800000, p) for _, u, c, r, p in recs if c not in (None, "") and p is not None]
    want = _py_snapshot(path, [(1, cells)], 1709791800000, "category_scores", imported=False)
    starts = ["200"]
    want = Counter({(*k, sum(1 for s in starts if s.encode() <= k[0].encode())): n for k, n in want.items()})
    assert spark_rows(job_queries.run_category_index_job(spark, path)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_late_file_catch_up_end_to_end(spark, scale):
    path = folder(scale)
    late = {r["path"] for r in source_queries.late_files_report(spark, path).collect()}
    recs = [r for r in feed(path, ".tsv.gz", "\t", False) if r[0] in late]
    cells = []
    for _, u, c, r, p in recs:
        if u not in (None, "") and p is not None:
            cells += [(u, "cf", _qual("iab", r, c), 1709856000000, p), (u, "seen", _qual(c), 1709856000000, "seen")]
    assert spark_rows(job_queries.catch_up_late_files(spark, path)) == _py_snapshot(path, [(49, cells)], 1709856000000)


def test_backfill_end_to_end(spark):
    import datetime as dt

    path = folder("sf0.01")
    recs = feed(path, ".tsv.gz", "\t", False)
    by_folder = {}
    for r in recs:
        by_folder.setdefault(r[0].rsplit("/", 1)[0] + "/", []).append(r)
    loads = []
    t0 = dt.datetime(2024, 3, 2, 0, 10, tzinfo=dt.timezone.utc)
    for i in range(168):
        clock = t0 + dt.timedelta(hours=i)
        d = (clock - dt.timedelta(days=1)).strftime("%Y-%m-%d")
        h = (clock - dt.timedelta(hours=1)).strftime("%H")
        ts = int(clock.timestamp() * 1000)
        cells = []
        for _, u, c, r, p in by_folder.get(f"d={d}/h={h}/p=market/", []):
            if u not in (None, "") and p is not None:
                cells += [(u, "cf", _qual("iab", r, c), ts, p), (u, "seen", _qual(c), ts, "seen")]
        loads.append((49 + i, cells))
    assert spark_rows(job_queries.backfill_hours(spark, path)) == _py_snapshot(path, loads, 1709942400000)


def test_region_splits_match_a_plain_replay(spark):
    from widecell.plans import table_queries

    path = folder("sf0.01")
    cells = pd.read_parquet(f"{path}/table_cells.parquet")
    counts = cells.groupby("row_key").size().to_dict()
    keys = sorted(counts, key=lambda k: k.encode())
    bounds = pd.read_parquet(f"{path}/region_bounds.parquet")
    starts = list(bounds[bounds.table_name == "user_scores"].sort_values("region").start_key)
    limit = -(-len(cells) // 20)

    def regions(starts):
        raw = [s.encode() for s in starts[1:]]
        out = {}
        import bisect

        for k in keys:
            out.setdefault(bisect.bisect_right(raw, k.encode()), []).append(k)
        return out

    while True:
        new = []
        for _, ks in regions(starts).items():
            load = sum(counts[k] for k in ks)
            if load > limit and len(ks) >= 2:
                before, pick = 0, None
                for k in ks:
                    if k != ks[0] and before * 2 >= load:
                        pick = k
                        break
                    before += counts[k]
                new.append(pick or ks[-1])
        if not new:
            break
        starts = [""] + sorted(set(starts[1:]) | set(new), key=lambda k: k.encode())
    final = regions(starts)
    want = Counter({(i, s, sum(counts[k] for k in final.get(i, []))): 1 for i, s in enumerate(starts)})
    assert spark_rows(table_queries.plan_region_splits(spark, path)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_report(spark, scale):
    path = folder(scale)
    recs = feed(path, ".tsv", "\t", False) + feed(path, ".tsv.gz", "\t", False) + feed(path, ".csv", ",", True)
    per = {}
    for p, uid, _, _, prob in recs:
        parts = dict(x.split("=", 1) for x in p.split("/")[:-1] if "=" in x)
        key = (parts.get("d", ""), parts.get("h", ""), parts.get("p", ""))
        n = per.setdefault(key, [0, 0, 0])
        n[0] += 1
        if uid in (None, ""):
            n[1] += 1
        elif prob is None:
            n[2] += 1
    want = Counter({(*k, a, b, c, norm((b + c) / a)): 1 for k, (a, b, c) in per.items()})
    assert spark_rows(source_queries.quarantine_report(spark, path)) == want


def test_job_spec_problems(spark):
    path = folder("sf0.01")
    jobs_df = pd.read_parquet(f"{path}/load_jobs.parquet").set_index("job_name")
    fams = pd.read_parquet(f"{path}/job_families.parquet").drop_duplicates(["job_name", "family"])
    tf = pd.read_parquet(f"{path}/table_families.parquet")
    have = set(zip(tf.table_name, tf.family))
    clock = "2024-03-07 00:10:00"
    want = Counter()
    for _, f in fams.iterrows():
        j = jobs_df.loc[f.job_name]
        cols = list(j.columns_in_order)
        parts = list(f.qualifier_parts) + [f.value_part]
        probs = set()
        if (j.table_name, f.family) not in have:
            probs.add("family_not_in_table")
        if any(p["tag"] not in ("TEXT", "VALUE") for p in parts):
            probs.add("unknown_tag")
        if any(p["tag"] == "VALUE" and p["token"] not in cols for p in parts):
            probs.add("unknown_column")
        if j.key_column not in cols:
            probs.add("key_not_in_columns")
        if f.files_per_region < 1:
            probs.add("bad_files_per_region")
        if plain_path(j.source_base, j.source_segments, clock) is None:
            probs.add("bad_source_segments")
        if plain_path(f.dest_base, f.dest_segments, clock) is None:
            probs.add("bad_dest")
        want[(f.job_name, f.family, tuple(sorted(probs)))] += 1
    assert spark_rows(job_queries.check_job_specs(spark, path)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_partition_paths_of_all_jobs(spark, scale):
    path = folder(scale)
    want = Counter()
    for table, base, segments in (("load_jobs", "source_base", "source_segments"), ("job_families", "dest_base", "dest_segments")):
        for row in spark.read.parquet(f"{path}/{table}.parquet").collect():
            resolved = plain_path(row[base], row[segments], "2024-03-07 00:10:00")
            want[(row["job_name"], row.asDict().get("family"), resolved, resolved is None)] += 1
    got = source_queries.resolve_partition_paths(spark, path).collect()
    assert Counter((r["job_name"], r["family"], r["path"], r["error"] is not None) for r in got) == want


@pytest.mark.parametrize("scale", SCALES)
def test_late_files(spark, scale):
    import datetime as dt

    path = folder(scale)
    runs = pd.read_parquet(f"{path}/load_runs.parquet")
    files = pd.read_parquet(f"{path}/source_files.parquet")
    want = Counter()
    for _, r in runs[(runs.job_name == "market_hourly") & (runs.status == "published")].iterrows():
        as_of = r.as_of.to_pydatetime().astimezone(dt.timezone.utc)
        folder_rel = (f"d={(as_of - dt.timedelta(days=1)).strftime('%Y-%m-%d')}/"
                      f"h={(as_of - dt.timedelta(hours=1)).strftime('%H')}/p=market/")
        for _, f in files.iterrows():
            landed = f.landed_at.to_pydatetime().astimezone(dt.timezone.utc)
            if f.path.rsplit("/", 1)[0] + "/" == folder_rel and landed > as_of:
                late = (landed - as_of) // dt.timedelta(seconds=1)
                want[(r.run_id, f.path, norm(landed), late)] += 1
    assert spark_rows(source_queries.late_files_report(spark, path)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_staged_batch_cells(spark, scale):
    import bisect
    import hashlib

    path = folder(scale)
    bounds = pd.read_parquet(f"{path}/region_bounds.parquet")
    starts = [s.encode() for s in bounds[bounds.table_name == "user_scores"].sort_values("region").start_key][1:]
    recs = _folder_records(path, "d=2024-03-06/h=05/p=market/")
    want = Counter()
    for u, fam, q, ts, v in _load_cells(recs, ("cf", "seen"), 1709791800000):
        n = 3 if fam == "seen" else 1
        bucket = int(hashlib.md5(u.encode()).hexdigest()[:8], 16) % n
        want[(fam, bisect.bisect_right(starts, u.encode()), bucket, u, q, ts, v)] += 1
    assert spark_rows(job_queries.stage_batch(spark, path)) == want


def test_derived_start_keys_on_stored_keys(spark):
    import bisect

    from widecell.plans import table_queries

    path = folder("sf0.01")
    keys = sorted(set(pd.read_parquet(f"{path}/table_cells.parquet").row_key), key=lambda k: k.encode())
    out = sorted((r["region"], r["start_key"]) for r in table_queries.derive_start_keys(spark, path).collect())
    starts = [k for _, k in out]
    assert [r for r, _ in out] == list(range(8)) and starts[0] == ""
    assert all(a.encode() < b.encode() for a, b in zip(starts[1:], starts[2:])) and set(starts[1:]) <= set(keys)
    counts = Counter(bisect.bisect_right([s.encode() for s in starts[1:]], k.encode()) for k in keys)
    assert all(len(keys) / 16 <= counts[i] <= 3 * len(keys) / 16 for i in range(8))


@pytest.mark.parametrize("scale", SCALES)
def test_record_to_cell_pieces(spark, scale):
    path = folder(scale)
    recs = feed(path, ".tsv.gz", "\t", False)
    assert spark_rows(cell_queries.derive_row_key(spark, path)) == Counter((r[1],) for r in recs)
    assert spark_rows(cell_queries.composite_qualifier(spark, path)) == Counter((u, _qual("iab", r, c)) for _, u, c, r, _ in recs)
    assert spark_rows(cell_queries.cell_value(spark, path)) == Counter(
        [(u, "cf", p) for _, u, _, _, p in recs] + [(u, "seen", "seen") for _, u, *_ in recs]
    )
    assert spark_rows(cell_queries.stamp_cells(spark, path)) == Counter(
        (u, _qual("iab", r, c), p, 1709791800000) for _, u, c, r, p in recs
    )


@pytest.mark.parametrize("scale", SCALES)
def test_union_keeps_every_cell(spark, scale):
    path = folder(scale)
    recs = feed(path, ".tsv.gz", "\t", False)
    want = Counter()
    for _, u, c, r, p in recs:
        want[(u, "cf", _qual("iab", r, c), 1709791800000, p)] += 1
        want[(u, "seen", _qual(c), 1709791800000, "seen")] += 1
    con = duck(path)
    want.update(tuple(norm(x) for x in row) for row in con.sql(table_sql.WIDE_ROW_CELLS_SQL).fetchall())
    assert spark_rows(cell_queries.union_families(spark, path)) == want


def _sort_key(c):
    return (c[0].encode(), c[1], c[2].encode() if c[2] is not None else b"")


@pytest.mark.parametrize("scale", SCALES)
def test_nested_rows_flatten_back_in_order(spark, scale):
    path = folder(scale)
    cells = pd.read_parquet(f"{path}/table_cells.parquet")
    want = Counter(zip(cells.row_key, cells.family, cells.qualifier, cells.ts, cells.value))
    got = Counter()
    for row in cell_queries.group_wide_rows(spark, path).collect():
        for fam, arr in row["families"].items():
            items = [(c["qualifier"], c["ts"], c["value"]) for c in arr]
            assert items == sorted(items, key=_sort_key)
            got.update((row["row_key"], fam, *i) for i in items)
    assert got == want

    from widecell.plans import table_queries

    snap = Counter(spark_rows(table_queries.read_table_snapshot(spark, path)))
    flat = Counter()
    for row in table_queries.export_wide_rows(spark, path).collect():
        for fam, arr in row["families"].items():
            items = [(c["qualifier"], c["ts"], c["value"]) for c in arr]
            assert items == sorted(items, key=lambda c: (c[0].encode(), -c[1]))
            flat.update((row["row_key"], fam, *i) for i in items)
    assert flat == snap


@pytest.mark.parametrize("scale", SCALES)
def test_staged_file_checks(spark, scale):
    import bisect

    from widecell.plans import table_queries

    path = folder(scale)
    staged = pd.read_parquet(f"{path}/staged_cells.parquet")
    bounds = pd.read_parquet(f"{path}/region_bounds.parquet")
    starts = [s.encode() for s in bounds[bounds.table_name == "user_scores"].sort_values("region").start_key][1:]
    want = Counter()
    for key, g in staged.groupby(["batch", "family", "region", "bucket"], sort=False):
        rows = list(zip(g.row_key, g.qualifier, g.ts))
        ordered = all(
            (a[0].encode(), a[1].encode(), -a[2]) <= (b[0].encode(), b[1].encode(), -b[2]) for a, b in zip(rows, rows[1:])
        )
        spans = len({bisect.bisect_right(starts, k.encode()) for k, _, _ in rows})
        want[(*key, len(rows), rows[0][0], rows[-1][0], ordered, spans)] += 1
    assert spark_rows(table_queries.verify_staged_layout(spark, path)) == want


def test_two_hourly_runs_into_one_table(spark, tmp_path):
    from widecell.plans import jobs
    from widecell.plans.catalog import Catalog
    from widecell.plans.store import TableStore

    path = folder("sf0.01")
    cat = Catalog(spark, path)
    store = TableStore(spark, str(tmp_path / "table"), cat.table_spec("user_scores"), cat.table_cells, cat.load_runs)
    job = cat.job("market_hourly")
    runs = [("2024-03-07 00:10:00", 1709770200000, "d=2024-03-06/h=23/p=market/"),
            ("2024-03-07 06:10:00", 1709791800000, "d=2024-03-06/h=05/p=market/")]
    loads = []
    for i, (clock, load_ts, folder_rel) in enumerate(runs):
        jobs.run_job(spark, job, store, cat.landing, clock, load_ts, f"run-{i}", path_root=str(tmp_path / "fs"))
        loads.append((49 + i, _load_cells(_folder_records(path, folder_rel), ("cf", "seen"), load_ts)))
    assert spark_rows(store.snapshot(1709856000000)) == _py_snapshot(path, loads, 1709856000000)
