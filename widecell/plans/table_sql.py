"""Reference SQL (DuckDB dialect) for queries over the stored table.

Each constant states, over the input tables registered as views under their
names, the rows one query returns.  Tests compare the Spark queries with
them.  Strings compare by bytes in both engines, which is the table's key
order.
"""

from __future__ import annotations

# Reads use 2024-03-08 00:00:00 UTC, in epoch ms.
READ_MS = 1709856000000


def _visible(cells: str, as_of: str, table: str = "user_scores", ttl: bool = True) -> str:
    """Visible cells of a relation of stored cells (with ``load_seq``) at a clock."""
    live = f"f.ttl_seconds IS NULL OR c.ts >= ({as_of}) - f.ttl_seconds * 1000" if ttl else "TRUE"
    return f"""
WITH fam AS (
  SELECT DISTINCT family, max_versions, ttl_seconds FROM table_families WHERE table_name = '{table}'
),
live AS (
  SELECT c.row_key, c.family, c.qualifier, c.ts, c.value, c.load_seq, f.max_versions
  FROM ({cells}) c JOIN fam f ON c.family = f.family
  WHERE {live}
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY load_seq DESC, value DESC) AS pick,
    dense_rank() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS version
  FROM live
)
SELECT row_key, family, qualifier, ts, value, load_seq FROM ranked WHERE pick = 1 AND version <= max_versions
"""


def _cols(sql: str, cols: str = "row_key, family, qualifier, ts, value") -> str:
    return f"SELECT {cols} FROM ({sql})"


def _region(key: str, table: str = "user_scores") -> str:
    return (
        f"(SELECT count(*) FROM (SELECT DISTINCT region, start_key FROM region_bounds "
        f"WHERE table_name = '{table}') b WHERE b.region > 0 AND b.start_key <= {key})::INTEGER"
    )


STORED_CELLS = "SELECT row_key, family, qualifier, ts, value, load_seq FROM table_cells"

VISIBLE_CELLS_SQL = _cols(_visible(STORED_CELLS, str(READ_MS)))

VISIBLE_CELLS_AFTER_LOAD_40_SQL = _cols(
    _visible(
        "SELECT * FROM table_cells WHERE load_seq <= 40",
        "(SELECT max(load_ts) FROM load_runs WHERE load_seq = 40)",
    )
)

UNEXPIRED_CELLS_SQL = f"""
SELECT c.row_key, c.family, c.qualifier, c.ts, c.value, c.load_seq
FROM table_cells c
JOIN (SELECT DISTINCT family, ttl_seconds FROM table_families WHERE table_name = 'user_scores') f ON c.family = f.family
WHERE f.ttl_seconds IS NULL OR c.ts >= {READ_MS} - f.ttl_seconds * 1000
"""

NEWEST_VERSIONS_SQL = _cols(_visible(STORED_CELLS, "0", ttl=False))

CF_KEY_RANGE_SQL = f"""
SELECT row_key, qualifier, ts, value FROM ({VISIBLE_CELLS_SQL})
WHERE family = 'cf' AND row_key >= '2' AND row_key < '4'
"""

WIDEST_ROWS_SQL = f"""
SELECT (row_number() OVER (ORDER BY cells DESC, row_key))::INTEGER AS rank, row_key, cells, families
FROM (
  SELECT row_key, count(*) AS cells, count(DISTINCT family)::INTEGER AS families
  FROM ({VISIBLE_CELLS_SQL}) GROUP BY row_key
)
ORDER BY cells DESC, row_key LIMIT 20
"""

HOT_ROW_HISTORY_SQL = f"""
WITH mine AS (SELECT * FROM table_cells WHERE row_key = '1100000000000000007'),
stored AS (
  SELECT row_key, family, qualifier, ts, value, load_seq,
         row_number() OVER (PARTITION BY family, qualifier, ts ORDER BY load_seq DESC, value DESC) AS pick
  FROM mine
),
vis AS ({_cols(_visible("SELECT * FROM mine", str(READ_MS)))})
SELECT s.family, s.qualifier, s.ts, s.value, s.load_seq, (v.row_key IS NOT NULL) AS visible
FROM stored s LEFT JOIN vis v ON s.family = v.family AND s.qualifier = v.qualifier AND s.ts = v.ts
WHERE s.pick = 1
"""

RETENTION_COUNTS_SQL = f"""
WITH coords AS (SELECT DISTINCT row_key, family, qualifier, ts FROM table_cells),
fam AS (SELECT DISTINCT family, max_versions, ttl_seconds FROM table_families WHERE table_name = 'user_scores'),
marked AS (
  SELECT c.*, f.family IS NOT NULL AS known, f.max_versions,
         (f.ttl_seconds IS NOT NULL AND c.ts < {READ_MS} - f.ttl_seconds * 1000) AS expired
  FROM coords c LEFT JOIN fam f ON c.family = f.family
),
per_cell AS (
  SELECT family, bool_or(known) AS known, count(*) AS stored, count(*) FILTER (WHERE known AND expired) AS expired,
         count(*) FILTER (WHERE known AND NOT expired) AS live, max(max_versions) AS max_versions
  FROM marked GROUP BY row_key, family, qualifier
)
SELECT family, sum(stored)::BIGINT AS stored,
  CASE WHEN bool_or(known) THEN sum(expired) END::BIGINT AS expired,
  CASE WHEN bool_or(known) THEN sum(live - least(live, max_versions)) END::BIGINT AS hidden,
  CASE WHEN bool_or(known) THEN sum(least(live, max_versions)) END::BIGINT AS visible
FROM per_cell GROUP BY family
"""

VERSION_DEPTH_SQL = """
SELECT family, versions, count(*) AS coordinates FROM (
  SELECT row_key, family, qualifier, count(DISTINCT ts) AS versions FROM table_cells GROUP BY ALL
) GROUP BY family, versions
"""

EARLIEST_STAGED_BATCH = (
    "(SELECT staged_path FROM load_runs WHERE status = 'staged' ORDER BY as_of, run_id LIMIT 1)"
)

MERGED_WITH_EARLIEST_BATCH_SQL = f"""
WITH batch AS (
  SELECT row_key, family, qualifier, ts, value, (SELECT max(load_seq) + 1 FROM load_runs) AS load_seq
  FROM staged_cells WHERE batch = {EARLIEST_STAGED_BATCH}
),
allc AS (SELECT row_key, family, qualifier, ts, value, load_seq FROM table_cells UNION ALL SELECT * FROM batch)
SELECT row_key, family, qualifier, ts, value, load_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY load_seq DESC, value DESC) AS pick
  FROM allc
) WHERE pick = 1
"""

EARLIEST_BATCH_CHANGES_SQL = f"""
WITH batch AS (
  SELECT row_key, family, qualifier, ts, max(value) AS new_value
  FROM staged_cells WHERE batch = {EARLIEST_STAGED_BATCH} GROUP BY ALL
),
stored AS (
  SELECT row_key, family, qualifier, ts, value AS old_value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY load_seq DESC, value DESC) AS pick
    FROM table_cells
  ) WHERE pick = 1
)
SELECT b.row_key, b.family, b.qualifier, b.ts,
  CASE WHEN s.old_value IS NULL THEN 'new' WHEN s.old_value = b.new_value THEN 'same' ELSE 'replaced' END AS change,
  s.old_value, b.new_value
FROM batch b LEFT JOIN stored s USING (row_key, family, qualifier, ts)
"""

CONFLICTING_VALUES_SQL = """
SELECT row_key, family, qualifier, ts, count(DISTINCT value) AS n_values, count(*) AS n_rows,
  count(DISTINCT load_seq) AS n_loads, arg_max(value, (load_seq, value)) AS kept_value
FROM table_cells GROUP BY row_key, family, qualifier, ts HAVING count(DISTINCT value) > 1
"""

QUALIFIER_CATALOG_SQL = f"""
SELECT family, qualifier, count(*) AS cells, count(DISTINCT row_key) AS row_keys, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({VISIBLE_CELLS_SQL}) GROUP BY family, qualifier
"""

LOAD_HISTORY_SQL = f"""
WITH stored AS (SELECT load_seq, count(*) AS n_rows, count(DISTINCT row_key) AS row_keys FROM table_cells GROUP BY load_seq),
vis AS (SELECT load_seq, count(*) AS visible FROM ({_visible(STORED_CELLS, str(READ_MS))}) GROUP BY load_seq),
runs AS (SELECT load_seq, max(load_ts) AS load_ts FROM load_runs WHERE load_seq IS NOT NULL GROUP BY load_seq)
SELECT s.load_seq, r.load_ts, s.n_rows, s.row_keys, coalesce(v.visible, 0) AS visible
FROM stored s LEFT JOIN vis v USING (load_seq) LEFT JOIN runs r USING (load_seq)
"""

TABLE_FAMILY_CELLS_SQL = """
SELECT row_key, family, qualifier, ts, value FROM table_cells
WHERE family IN (SELECT family FROM table_families WHERE table_name = 'user_scores')
"""

DISTINCT_KEY_REGIONS_SQL = f"SELECT row_key, {_region('k.row_key')} AS region FROM (SELECT DISTINCT row_key FROM table_cells) k"

KEY_BUCKETS_SQL = """
SELECT row_key, f AS files_per_region,
  CASE WHEN least(f, 32) = 1 THEN 0
       ELSE (('0x' || substr(md5(row_key), 1, 8))::UBIGINT % least(f, 32))::INTEGER END AS bucket
FROM (SELECT DISTINCT row_key FROM table_cells), (VALUES (1), (3), (100)) v(f)
"""

_LAID_OUT = f"""
SELECT c.family, {_region('c.row_key')} AS region,
  CASE WHEN c.family = 'seen' THEN (('0x' || substr(md5(c.row_key), 1, 8))::UBIGINT % 3)::INTEGER ELSE 0 END AS bucket,
  c.row_key, c.qualifier, c.ts, c.value
FROM table_cells c WHERE c.family IN (SELECT family FROM table_families WHERE table_name = 'user_scores')
"""

SLOT_POSITIONS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY family, region, bucket ORDER BY row_key, qualifier, ts DESC, value) - 1 AS position
FROM ({_LAID_OUT})
"""

REGION_LOAD_SQL = f"""
WITH fam AS (SELECT DISTINCT family FROM table_families WHERE table_name = 'user_scores'),
reg AS (SELECT DISTINCT region, start_key FROM region_bounds WHERE table_name = 'user_scores'),
cells AS (
  SELECT c.family, {_region('c.row_key')} AS region, c.row_key,
         octet_length(encode(c.row_key)) + octet_length(encode(c.qualifier)) + octet_length(encode(c.value)) + 8 AS size
  FROM table_cells c WHERE c.family IN (SELECT family FROM fam)
),
agg AS (SELECT family, region, count(*) AS cells, count(DISTINCT row_key) AS row_keys, sum(size) AS bytes FROM cells GROUP BY ALL),
grid AS (
  SELECT f.family, r.region, r.start_key, coalesce(a.cells, 0) AS cells, coalesce(a.row_keys, 0) AS row_keys,
         coalesce(a.bytes, 0)::BIGINT AS bytes
  FROM fam f CROSS JOIN reg r LEFT JOIN agg a ON a.family = f.family AND a.region = r.region
)
SELECT family, region, start_key, cells, row_keys, bytes,
  CASE WHEN sum(cells) OVER (PARTITION BY family) > 0 THEN cells / sum(cells) OVER (PARTITION BY family) ELSE 0.0 END AS share
FROM grid
"""

COMPACTED_CELLS_SQL = f"SELECT row_key, family, qualifier, ts, value, {_region('v.row_key')} AS region FROM ({VISIBLE_CELLS_SQL}) v"

RESPLIT_KEYS = ["", "1", "100", "102", "104", "106", "11", "12", "13", "15", "16", "2", "3", "4", "5", "6", "7", "8", "9", "a"]

RESPLIT_CELLS_SQL = (
    "SELECT c.row_key, c.family, c.qualifier, c.ts, c.value, c.load_seq, "
    "(SELECT count(*) FROM (VALUES " + ", ".join(f"('{k}')" for k in RESPLIT_KEYS[1:]) + ") s(k) "
    "WHERE s.k <= c.row_key)::INTEGER AS region FROM table_cells c"
)

WIDE_ROW_CELLS_SQL = """
SELECT w.row_key, f.key AS family, x.qualifier, x.ts, x.value
FROM wide_rows w, unnest(map_entries(w.families)) AS t(f), unnest(f.value) AS u(x)
"""

WIDE_ROW_TABLE_CELLS_SQL = f"""
SELECT * FROM ({WIDE_ROW_CELLS_SQL})
WHERE family IN (SELECT family FROM table_families WHERE table_name = 'user_scores')
"""

AFTER_WIDE_ROW_LOAD_SQL = _cols(_visible(
    f"""SELECT row_key, family, qualifier, ts, value, load_seq FROM table_cells
    UNION ALL
    SELECT row_key, family, qualifier, ts, value, (SELECT max(load_seq) + 1 FROM load_runs) AS load_seq
    FROM ({WIDE_ROW_TABLE_CELLS_SQL})
    WHERE row_key IS NOT NULL AND row_key <> '' AND qualifier IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL""",
    str(READ_MS),
))

AFTER_EVENT_LOAD_SQL = _cols(_visible(
    f"""{STORED_CELLS}
    UNION ALL
    SELECT user_id::VARCHAR, 'meta', 'event-' || coalesce(event_type, 'null'), floor(epoch_us(ts) / 1000)::BIGINT, props,
           (SELECT max(load_seq) + 1 FROM load_runs)
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND props IS NOT NULL""",
    str(READ_MS),
))

_STAGED_RUNS = """
SELECT staged_path, (SELECT max(load_seq) FROM load_runs) + row_number() OVER (ORDER BY as_of, run_id) AS load_seq
FROM load_runs WHERE status = 'staged'
"""

AFTER_RESTART_SQL = _cols(_visible(
    f"""SELECT row_key, family, qualifier, ts, value, load_seq FROM table_cells
    UNION ALL
    SELECT s.row_key, s.family, s.qualifier, s.ts, s.value, r.load_seq
    FROM staged_cells s JOIN ({_STAGED_RUNS}) r ON s.batch = r.staged_path""",
    str(READ_MS),
))

EARLIEST_BATCH_AT_CURRENT_REGIONS_SQL = f"""
SELECT family, {_region('s.row_key')} AS region, row_key, qualifier, ts, value
FROM staged_cells s WHERE batch = {EARLIEST_STAGED_BATCH}
"""

REBUILT_FROM_BATCHES_SQL = _cols(_visible(
    """SELECT s.row_key, s.family, s.qualifier, s.ts, s.value, o.load_seq
    FROM staged_cells s JOIN (
      SELECT b.batch, row_number() OVER (ORDER BY r.as_of NULLS LAST, r.run_id NULLS LAST, b.batch) AS load_seq
      FROM (SELECT DISTINCT batch FROM staged_cells) b LEFT JOIN load_runs r ON r.staged_path = b.batch
    ) o ON s.batch = o.batch""",
    str(READ_MS),
))

PARTITION_INVENTORY_SQL = """
WITH lines AS (SELECT path, count(DISTINCT line_no) AS lines FROM score_lines GROUP BY path),
files AS (
  SELECT f.path, f.landed_at, l.lines, regexp_extract(f.path, '^(.*)/[^/]*$', 1) AS folder
  FROM source_files f LEFT JOIN lines l USING (path)
)
SELECT regexp_extract(folder, '(?:^|/)d=([^/]*)', 1) AS d, regexp_extract(folder, '(?:^|/)h=([^/]*)', 1) AS h,
  regexp_extract(folder, '(?:^|/)p=([^/]*)', 1) AS p, count(*) AS files, count(*) FILTER (WHERE lines IS NULL) AS empty_files,
  coalesce(sum(lines), 0)::BIGINT AS lines, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM files GROUP BY ALL
"""

ENCODED_CELLS_SQL = "SELECT encode(row_key) AS row_key, family, encode(qualifier) AS qualifier, ts, encode(value) AS value FROM table_cells"

_FILE_FOLDERS = """
SELECT regexp_extract(f, '(?:^|/)d=([^/]*)', 1) AS d, regexp_extract(f, '(?:^|/)h=([^/]*)', 1) AS h,
       regexp_extract(f, '(?:^|/)p=([^/]*)', 1) AS p, landed_at
FROM (SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS f, landed_at FROM source_files)
"""

LANDING_LAG_SQL = f"""
WITH lags AS (
  SELECT p, d, floor(epoch_us(landed_at) / 1e6)::BIGINT
         - (epoch_us((d || ' 00:00:00')::TIMESTAMP + (h::INTEGER + 1) * INTERVAL 1 HOUR) // 1000000) AS lag_seconds
  FROM ({_FILE_FOLDERS})
)
SELECT p, d, count(*) AS files, min(lag_seconds) AS min_lag_seconds,
  quantile_cont(lag_seconds, 0.5) AS median_lag_seconds, max(lag_seconds) AS max_lag_seconds,
  count(*) FILTER (WHERE lag_seconds > 3600) AS later_than_an_hour
FROM lags GROUP BY p, d
"""

ERASED_ROWS_SQL = """
WITH erased AS (
  SELECT DISTINCT row_key FROM table_cells WHERE row_key = '1100000000000000007' OR md5(row_key) LIKE '0%'
),
stored AS (
  SELECT 'table' AS store, load_seq::VARCHAR AS part, row_key FROM table_cells
  UNION ALL
  SELECT 'staged', batch, row_key FROM staged_cells
)
SELECT store, part, count(e.row_key) AS erased, count(*) - count(e.row_key) AS kept
FROM stored s LEFT JOIN erased e ON s.row_key = e.row_key
GROUP BY store, part
"""

VISIBLE_CELLS_WITHOUT_LOAD_44_SQL = _cols(_visible("SELECT * FROM table_cells WHERE load_seq <> 44", str(READ_MS)))

CHANGES_SINCE_LOAD_40_SQL = f"""
SELECT row_key, family, qualifier, ts,
  CASE WHEN o.row_key IS NULL THEN 'added' WHEN n.row_key IS NULL THEN 'removed' ELSE 'replaced' END AS change,
  o.value AS old_value, n.value AS new_value
FROM ({_cols(_visible("SELECT * FROM table_cells WHERE load_seq <= 40", "1709769600000"))}) o
FULL JOIN ({VISIBLE_CELLS_SQL}) n USING (row_key, family, qualifier, ts)
WHERE o.value IS DISTINCT FROM n.value
"""

STORED_ROWS_SQL = f"""
SELECT load_seq, family, {_region("row_key")} AS region, count(*) AS rows FROM table_cells GROUP BY ALL
"""
