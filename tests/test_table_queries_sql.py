"""Table queries against their reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck, folder
from widecell.plans import cell_queries, job_queries, source_queries, table_queries
from widecell.plans import table_sql as sql

CASES = [
    (cell_queries.flatten_wide_rows, sql.WIDE_ROW_CELLS_SQL, ()),
    (cell_queries.keep_table_families, sql.WIDE_ROW_TABLE_CELLS_SQL, ()),
    (cell_queries.encode_cells, sql.ENCODED_CELLS_SQL, ()),
    (table_queries.assign_region, sql.DISTINCT_KEY_REGIONS_SQL, ()),
    (table_queries.assign_bucket, sql.KEY_BUCKETS_SQL, ()),
    (table_queries.sort_cells, sql.SLOT_POSITIONS_SQL, ()),
    (table_queries.region_load_report, sql.REGION_LOAD_SQL, ()),
    (table_queries.read_table_snapshot, sql.VISIBLE_CELLS_SQL, ()),
    (table_queries.read_table_at_load, sql.VISIBLE_CELLS_AFTER_LOAD_40_SQL, ()),
    (table_queries.expire_ttl, sql.UNEXPIRED_CELLS_SQL, ()),
    (table_queries.retain_versions, sql.NEWEST_VERSIONS_SQL, ()),
    (table_queries.key_range_scan, sql.CF_KEY_RANGE_SQL, ()),
    (table_queries.hot_row_keys, sql.WIDEST_ROWS_SQL, ()),
    (table_queries.row_history, sql.HOT_ROW_HISTORY_SQL, ()),
    (table_queries.retention_report, sql.RETENTION_COUNTS_SQL, ()),
    (table_queries.version_depth_report, sql.VERSION_DEPTH_SQL, ()),
    (table_queries.merge_batch, sql.MERGED_WITH_EARLIEST_BATCH_SQL, ()),
    (table_queries.batch_diff, sql.EARLIEST_BATCH_CHANGES_SQL, ()),
    (table_queries.duplicate_coordinates_report, sql.CONFLICTING_VALUES_SQL, ()),
    (table_queries.qualifier_catalog, sql.QUALIFIER_CATALOG_SQL, ()),
    (table_queries.load_history_report, sql.LOAD_HISTORY_SQL, ()),
    (source_queries.partition_inventory, sql.PARTITION_INVENTORY_SQL, ()),
    (source_queries.landing_lag_report, sql.LANDING_LAG_SQL, ()),
    (job_queries.write_sorted_files, sql.SLOT_POSITIONS_SQL, ("file", "position")),
    (job_queries.compact_table, sql.COMPACTED_CELLS_SQL, ()),
    (job_queries.resplit_table, sql.RESPLIT_CELLS_SQL, ()),
    (job_queries.load_wide_rows, sql.AFTER_WIDE_ROW_LOAD_SQL, ()),
    (job_queries.load_event_table, sql.AFTER_EVENT_LOAD_SQL, ()),
    (job_queries.restart_interrupted_loads, sql.AFTER_RESTART_SQL, ()),
    (job_queries.load_staged_batch, sql.EARLIEST_BATCH_AT_CURRENT_REGIONS_SQL, ()),
    (job_queries.rebuild_table_from_batches, sql.REBUILT_FROM_BATCHES_SQL, ()),
    (job_queries.erase_users, sql.ERASED_ROWS_SQL, ()),
    (job_queries.revert_load, sql.VISIBLE_CELLS_WITHOUT_LOAD_44_SQL, ()),
    (job_queries.export_table_changes, sql.CHANGES_SINCE_LOAD_40_SQL, ()),
    (job_queries.table_file_report, sql.STORED_ROWS_SQL, ("files", "bytes")),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,reference,drop", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, scale, query, reference, drop):
    path = folder(scale)
    assert_same_rows(query(spark, path), duck(path), reference, drop)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_files_of_a_slot_are_sorted_and_do_not_overlap(spark, scale):
    slots = {}
    for r in job_queries.write_sorted_files(spark, folder(scale)).collect():
        cell = (r["row_key"].encode(), r["qualifier"].encode(), -r["ts"])
        slots.setdefault((r["family"], r["region"], r["bucket"]), {}).setdefault(r["file"], []).append((r["position"], cell))
    for files in slots.values():
        ordered = [sorted(rows) for rows in files.values()]
        assert all([p for p, _ in rows] == list(range(len(rows))) for rows in ordered)
        ordered.sort(key=lambda rows: (rows[0][1], rows[-1][1]))
        cells = [cell for rows in ordered for _, cell in rows]
        assert cells == sorted(cells)
