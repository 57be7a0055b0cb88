"""Load jobs: from landed delimited files or caller-built rows into the table.

A run of a declarative job:

1. resolves its source folder and each family's staging folder from the
   path templates at the run's one clock;
2. reads the source folder with the job's columns, delimiter and header
   setting (gzip files are read by extension);
3. sets aside, whole, every record whose key is null or empty or whose value
   for a family is null, writing them with file and reason to quarantine;
4. builds every family's cell from each remaining record in one projection,
   stamps them with the run's load time, routes them to regions and file
   slots, and stages them as sorted files in ``<dest>/<table>_<run_id>/``
   (an existing folder is never overwritten);
5. publishes the staged batch as the table's next load in one log append and
   records the run with its counts.

Families the table lacks are dropped with a warning before anything is read.
"""

from __future__ import annotations

import logging
import uuid
from collections import OrderedDict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from widecell.functions.columns import bucket_for_files, bucket_of, field, region_of
from widecell.functions.paths import ntz_from_instant, resolve_paths
from widecell.functions.storage import exists, made_here
from widecell.operators import cells as cell_ops
from widecell.operators.cells import CELL_COLUMNS
from widecell.operators.changes import table_changes
from widecell.plans.store import RunEvent, TableStore
from widecell.sinks.files import read_sorted_files, write_quarantine, write_sorted_files
from widecell.sources.delimited import folder_of
from widecell.spec import VALUE, Clock, FamilySpec, JobSpec, SpecError, TableSpec, segments_json
from widecell.functions.frames import rows_frame

log = logging.getLogger(__name__)


@dataclass
class RunResult:
    run_id: str
    load_seq: int | None
    staged_paths: list[str]
    records: int
    set_aside: int
    cells: int


def set_aside_reason(key_column: str, families) -> F.Column:
    """``null_key`` for a null or empty key, else ``null_value`` when a family's value field is null."""
    key = field(key_column)
    value_fields = sorted({f.value_part.token for f in families if f.value_part.tag == VALUE})
    null_value = None
    for name in value_fields:
        c = field(name).isNull()
        null_value = c if null_value is None else null_value | c
    reason = F.when(key.isNull() | (key == ""), F.lit("null_key"))
    if null_value is not None:
        reason = reason.when(null_value, F.lit("null_value"))
    return reason


def bucket_column(families: list[FamilySpec]) -> F.Column:
    """Each cell's file slot under its own family's file count."""
    expr = None
    for fam in families:
        cond = F.col("family") == F.lit(fam.name)
        b = bucket_of(F.col("row_key"), fam.buckets)
        expr = F.when(cond, b) if expr is None else expr.when(cond, b)
    return expr.otherwise(F.lit(0)).cast("int")


def build_cells(records: DataFrame, job: JobSpec, families: list[FamilySpec], load_ts, keep=()) -> DataFrame:
    """Cells of valid records, stamped and placed in their file slots (region added later)."""
    cells = cell_ops.fan_out_families(records, job.key_column, families, job.qualifier_separator, keep)
    cells = cell_ops.stamp_cells(cells, load_ts)
    return cells.withColumn("bucket", bucket_column(families))


def stage_batch(cells: DataFrame, table: TableSpec, path: str, whole_slots: bool = False) -> str:
    """Write one run's cells as a sorted batch in a new folder; fails if it exists.

    A slot that is much larger than others becomes several files, written by
    several tasks; with ``whole_slots`` each slot is exactly one file.
    """
    laid = cells.withColumn("region", region_of(F.col("row_key"), table.start_keys))
    return write_sorted_files(laid, made_here(cells.sparkSession, path), table.codecs, whole_slots=whole_slots)


def attempt_folder(store: TableStore, path: str, run_id: str) -> str:
    """Where a run writes: ``path``, or a folder beside it if a stopped attempt of the same run left that behind.

    A run that reached the log keeps its folders, so writing there again fails.
    """
    if not exists(store.spark, path) or not store.runs().where(F.col("run_id") == run_id).isEmpty():
        return path
    log.warning("run %s was stopped before it was staged; its folder %s is left aside", run_id, path)
    return f"{path}-{uuid.uuid4().hex[:8]}"


def run_job(
    spark: SparkSession,
    job: JobSpec,
    store: TableStore,
    source,
    as_of: str,
    load_ts: int,
    run_id: str,
    path_root: str = "",
    publish: bool = True,
    whole_slots: bool = False,
) -> RunResult:
    """One run of a declarative job; see the module docstring for the steps.

    With ``whole_slots`` a region has at most the job's number of files, even
    if one of them grows large.
    """
    families, paths = _plan(spark, job, store, as_of)
    source_folder = paths.pop("_source")
    records = source.read_folder(source_folder, job.columns, job.delimiter, job.has_header)
    return load_records(
        spark, job, store, records, families, paths, as_of, load_ts, run_id, path_root, publish, whole_slots=whole_slots
    )


def run_all(
    spark: SparkSession,
    job_names: Iterable[str],
    load_job: Callable[[str], JobSpec],
    problems: Mapping[str, list[str]],
    stores: Mapping[str, TableStore],
    source,
    as_of: str,
    load_ts: int,
    path_root: str = "",
) -> dict[str, str]:
    """Run many jobs at one clock, in order of their names, so that a broken one does not stop the others.

    ``problems`` lists what a check of the definitions found: such jobs are
    refused before any of their data is read.  A job that fails while it runs
    publishes nothing.  Both are recorded in their table's run log with the
    reason.  ``stores`` maps table names to tables.  Returns each job's outcome:
    ``published``, ``refused`` or ``failed``.
    """
    outcomes = {}
    for name in sorted(job_names, key=lambda n: n.encode("utf-8")):
        run_id, store, found = str(uuid.uuid4()), None, "; ".join(problems.get(name, []))
        try:
            job = load_job(name)
            store = stores[job.table_name]
            if not found:
                run_job(spark, job, store, source, as_of, load_ts, run_id, path_root)
                outcomes[name] = "published"
                continue
            outcomes[name] = "refused"
        except Exception as e:  # whatever breaks one job must not reach the others
            outcomes[name], found = "refused" if found or isinstance(e, SpecError) else "failed", found or f"{type(e).__name__}: {e}"[:2000]
        log.warning("job %s %s: %s", name, outcomes[name], found)
        (store or next(iter(stores.values()))).append_events([
            RunEvent(run_id=run_id, job_name=name, as_of=_ts(as_of), load_ts=load_ts, status=outcomes[name], note=found)
        ])
    return outcomes


def _plan(spark: SparkSession, job: JobSpec, store: TableStore, as_of: str):
    """The job's families the table has, and its resolved source and staging folders."""
    table = store.table
    families = list(cell_ops.warn_missing_families(job, table.family_names))
    if not families:
        raise ValueError(f"job {job.name}: none of its families is in table {table.name}")
    templates = {"_source": (job.source_base, segments_json(job.source_segments))}
    for fam in families:
        templates[fam.name] = (fam.dest_base, segments_json(fam.dest_segments))
    return families, resolve_paths(spark, templates, [as_of])[0]


def load_records(
    spark: SparkSession,
    job: JobSpec,
    store: TableStore,
    records: DataFrame,
    families: list[FamilySpec],
    dests: dict[str, str],
    as_of: str,
    load_ts: int,
    run_id: str,
    path_root: str = "",
    publish: bool = True,
    whole_slots: bool = False,
    files: str | None = None,
) -> RunResult:
    """Set aside bad records, build, stage and (optionally) publish one run's cells.

    ``files`` names a folder that lists the source files, for the run log.
    """
    table = store.table
    checked = records.withColumn("reason", set_aside_reason(job.key_column, families)).persist()
    try:
        # The counts ride along with the quarantine write instead of a pass of their own.
        seen = Observation(f"records-{run_id}")
        observed = checked.observe(seen, F.count(F.lit(1)).alias("records"), F.count("reason").alias("set_aside"))
        write_quarantine(observed.filter(F.col("reason").isNotNull()), attempt_folder(store, f"{store.root}/quarantine/{run_id}", run_id))
        n_bad = int(seen.get["set_aside"])
        n_good = int(seen.get["records"]) - n_bad
        good = checked.filter(F.col("reason").isNull()).drop("reason")
        cells = build_cells(good, job, families, load_ts)

        by_dest: OrderedDict[str, list[str]] = OrderedDict()
        for fam in families:
            by_dest.setdefault(dests[fam.name], []).append(fam.name)
        staged = []
        for dest, names in by_dest.items():
            target = attempt_folder(store, f"{path_root}{dest}{table.name}_{run_id}", run_id)
            stage_batch(cells.filter(F.col("family").isin(names)), table, target, whole_slots)
            staged.append(target)
    finally:
        checked.unpersist()

    event = RunEvent(
        run_id=run_id, job_name=job.name, as_of=_ts(as_of), load_ts=int(load_ts), status="staged",
        staged_path=";".join(staged), records=n_good + n_bad, set_aside=n_bad, cells=n_good * len(families),
        note=keys_note(table.start_keys), files=files,
    )
    store.append_events([event])
    load_seq = None
    if publish:
        load_seq = publish_staged(store, [(event, staged)], staged_keys=table.start_keys)[0]
    return RunResult(run_id, load_seq, staged, n_good + n_bad, n_bad, n_good * len(families))


def catch_up_files(
    spark: SparkSession,
    job: JobSpec,
    store: TableStore,
    source,
    files: DataFrame,
    as_of: str,
    load_ts: int,
    run_id: str,
    path_root: str = "",
) -> RunResult | None:
    """Load listed source files that earlier runs missed, as one new load.

    The files are listed first, in a folder that the run's log events name.
    The event that publishes their cells thus also marks them as loaded: after
    a stop at any point, a file is either loaded and marked or neither.
    """
    todo = files.select("path").distinct()
    lists = store.events().where("files is not null and status = 'published'").select("files").distinct().collect()
    if lists:
        loaded = spark.read.schema("path string").parquet(*(r["files"] for r in lists))
        todo = todo.join(loaded, "path", "left_anti")
    listed = f"{store.root}/files/{run_id}-{uuid.uuid4().hex[:8]}"
    todo.write.parquet(listed)
    todo = spark.read.schema("path string").parquet(listed)
    if todo.isEmpty():
        return None
    families, paths = _plan(spark, job, store, as_of)
    paths.pop("_source")
    records = source.read_files(todo, job.columns, job.delimiter, job.has_header)
    return load_records(spark, job, store, records, families, paths, as_of, load_ts, run_id, path_root, files=listed)


def keys_note(start_keys) -> str:
    """A fingerprint of the start keys a batch was staged under, kept in its run event."""
    import hashlib

    digest = hashlib.sha1("\0".join(start_keys).encode("utf-8")).hexdigest()
    return f"start_keys:{digest}"


def resume_staged_runs(store: TableStore) -> list[int]:
    """Publish, in clock order, every run this table staged as files and never published.

    A batch staged under the table's current start keys is linked in place;
    one staged under other keys is re-routed.  Each run is published in one
    step, and published runs are skipped, so resuming twice publishes nothing
    twice.
    """
    current = keys_note(store.table.start_keys)
    published = []
    for r in staged_runs(store):
        # Only runs staged as files by a job here carry a layout fingerprint;
        # batches kept elsewhere go through restart_interrupted_loads.
        if not r["staged_path"] or not (r["note"] or "").startswith("start_keys:"):
            continue
        ev = RunEvent(run_id=r["run_id"], job_name=r["job_name"], as_of=r["as_of"], load_ts=r["load_ts"],
                      staged_path=r["staged_path"], note=r["note"], files=r["files"])
        keys = store.table.start_keys if r["note"] == current else None
        published += publish_staged(store, [(ev, r["staged_path"].split(";"))], staged_keys=keys)
    return published


def _ts(iso: str):
    from datetime import datetime, timezone

    return datetime.strptime(iso, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


def publish_staged(store: TableStore, batches: list[tuple[RunEvent, list[str]]], staged_keys=None) -> list[int]:
    """Publish staged batches as the next loads, in the given order, in one step.

    Batches staged under the table's current start keys (``staged_keys``)
    already have the table's layout: the log links their folders and nothing
    is rewritten.  Others are read back, re-routed to the current regions (so
    no file crosses a start key) and written once.  Either way one log append
    makes every batch visible.
    """
    spark = store.spark
    first = store.last_load_seq() + 1
    if staged_keys is not None and tuple(staged_keys) == tuple(store.table.start_keys):
        events = [
            RunEvent(**{**ev.__dict__, "status": "published", "load_seq": first + i, "links": ";".join(paths)})
            for i, (ev, paths) in enumerate(batches)
        ]
        store.publish(events)
        return [first + i for i in range(len(batches))]
    frames = []
    for i, (_, paths) in enumerate(batches):
        for p in store.batch_folders(";".join(paths)):
            frames.append(read_sorted_files(spark, p).withColumn("load_seq", F.lit(first + i).cast("long")))
    cells = frames[0]
    for f in frames[1:]:
        cells = cells.unionByName(f)
    ids = store.write_loads(cells.drop("region"), loads=[first + i for i in range(len(batches))])
    events = []
    for i, (ev, _) in enumerate(batches):
        seq = first + i
        events.append(RunEvent(**{**ev.__dict__, "status": "published", "load_seq": seq, "publish": ids.get(seq)}))
    store.publish(events)
    return [first + i for i in range(len(batches))]


def publish_cells(store: TableStore, cells: DataFrame, events: list[RunEvent], replaces: bool = False) -> list[int]:
    """Publish cells that carry a 0-based ``batch_index`` as consecutive new loads, in one step."""
    first = store.last_load_seq() + 1
    numbered = cells.withColumn("load_seq", (F.col("batch_index") + F.lit(first)).cast("long")).drop("batch_index")
    ids = store.write_loads(numbered, loads=[first + i for i in range(len(events))])
    out = []
    for i, ev in enumerate(events):
        seq = first + i
        out.append(RunEvent(**{**ev.__dict__, "status": "published", "load_seq": seq, "publish": ids.get(seq),
                               "replaces": replaces and i == 0}))
    store.publish(out)
    return [first + i for i in range(len(events))]


def load_wide_rows(
    store: TableStore, wide: DataFrame, run_id: str, as_of: str, files_per_region: int = 1, staging: str | None = None
) -> RunResult:
    """Load caller-built wide rows with their own timestamps; each region gets one file by default."""
    cells = cell_ops.flatten_wide_rows(wide)
    return load_cells(store, cells, "wide_rows", run_id, as_of, files_per_region, staging, whole_slots=True)


def load_cells(
    store: TableStore, cells: DataFrame, job_name: str, run_id: str, as_of: str, files_per_region: int = 1,
    staging: str | None = None, whole_slots: bool = False,
) -> RunResult:
    """Load cells that already have their timestamps.

    Cells of families the table lacks are dropped with a warning; cells with
    a null or empty key or a null qualifier, ts or value are set aside with
    the reason; the rest are staged as sorted files and published as the next load.
    """
    spark = store.spark
    table = store.table
    cells = cell_ops.keep_table_families(cells, table.family_names)
    reason = (
        F.when(F.col("row_key").isNull() | (F.col("row_key") == ""), F.lit("null_key"))
        .when(F.col("qualifier").isNull(), F.lit("null_qualifier"))
        .when(F.col("ts").isNull(), F.lit("null_ts"))
        .when(F.col("value").isNull(), F.lit("null_value"))
    )
    checked = cells.withColumn("reason", reason).persist()
    try:
        seen = Observation(f"cells-{run_id}")
        observed = checked.observe(seen, F.count(F.lit(1)).alias("cells"), F.count("reason").alias("set_aside"))
        write_quarantine(observed.filter(F.col("reason").isNotNull()), attempt_folder(store, f"{store.root}/quarantine/{run_id}", run_id))
        n_bad = int(seen.get["set_aside"])
        n_good = int(seen.get["cells"]) - n_bad
        good = checked.filter(F.col("reason").isNull()).drop("reason")
        good = good.withColumn("bucket", bucket_for_files(F.col("row_key"), files_per_region))
        target = attempt_folder(store, f"{staging or store.root + '/staging'}/{table.name}_{run_id}", run_id)
        stage_batch(good, table, target, whole_slots=whole_slots)
    finally:
        checked.unpersist()
    event = RunEvent(run_id=run_id, job_name=job_name, as_of=_ts(as_of), status="staged", staged_path=target,
                     records=n_good + n_bad, set_aside=n_bad, cells=n_good, note=keys_note(table.start_keys))
    store.append_events([event])
    seq = publish_staged(store, [(event, [target])], staged_keys=table.start_keys)[0]
    return RunResult(run_id, seq, [target], n_good + n_bad, n_bad, n_good)


def staged_runs(store: TableStore) -> list:
    """Runs whose batch was staged and never published, oldest clock first."""
    return (
        store.runs().filter(F.col("status") == "staged").orderBy("as_of", "run_id")
        .select("run_id", "job_name", "as_of", "load_ts", "staged_path", "note", "files").collect()
    )


def publish_staged_table(store: TableStore, staged_cells: DataFrame, runs: list) -> list[int]:
    """Publish batches kept as a table of staged cells (a ``batch`` column), one load per run.

    The batches are re-routed to the table's current start keys (their
    staged regions came from older keys), keep their file slots, and are
    written in one pass and made visible in one log append.
    """
    if not runs:
        return []
    spark = store.spark
    order = rows_frame(spark, 
        [(r["staged_path"], i) for i, r in enumerate(runs)], "batch string, batch_index int"
    )
    cells = staged_cells.join(order, "batch").select(*CELL_COLUMNS, "bucket", "batch_index")
    found = {r[0] for r in cells.select("batch_index").distinct().collect()}
    for i, r in enumerate(runs):
        if i not in found:
            log.warning("staged batch %s of run %s was not found; the run stays staged", r["staged_path"], r["run_id"])
    if len(found) < len(runs):
        return publish_staged_table(store, staged_cells, [r for i, r in enumerate(runs) if i in found])
    events = [
        RunEvent(run_id=r["run_id"], job_name=r["job_name"], as_of=r["as_of"], load_ts=r["load_ts"],
                 staged_path=r["staged_path"])
        for r in runs
    ]
    return publish_cells(store, cells, events)


def restart_interrupted_loads(store: TableStore, staged_cells: DataFrame) -> list[int]:
    """Publish every staged, never published batch kept in ``staged_cells``, in clock order.

    Runs staged as files by a job here are left to :func:`resume_staged_runs`.
    A rerun publishes nothing twice.
    """
    kept = [r for r in staged_runs(store) if not (r["note"] or "").startswith("start_keys:")]
    return publish_staged_table(store, staged_cells, kept)


def backfill(
    spark: SparkSession,
    job: JobSpec,
    store: TableStore,
    source,
    clocks: list[str],
    path_root: str = "",
    clocks_at_once: int = 56,
) -> list[int]:
    """Run a job once per past clock, in order; batches are staged in passes of ``clocks_at_once`` clocks.

    Every run is published by itself, in clock order.  Clocks whose run is
    already published are skipped, so a stopped backfill stages at most one
    pass again and publishes nothing twice.
    """
    done = {
        r[0]
        for r in store.runs()
        .filter((F.col("job_name") == job.name) & (F.col("status") == "published"))
        .select(F.date_format(ntz_from_instant(F.col("as_of")), "yyyy-MM-dd HH:mm:ss"))
        .collect()
    }
    todo = [c for c in clocks if c not in done]
    loads = []
    for i in range(0, len(todo), clocks_at_once):
        loads += _backfill_pass(spark, job, store, source, todo[i : i + clocks_at_once])
    return loads


def _backfill_pass(spark: SparkSession, job: JobSpec, store: TableStore, source, todo: list[str]) -> list[int]:
    """Stage a job's batches for the clocks ``todo`` together, then publish them one by one.

    Every clock's folder is resolved in one step and each folder is read
    once.  All runs' cells are built together and written at once into
    the table's folder, one load folder per run, where they stay invisible
    until the run's own log event names them.  A run's staged batch is its
    load folder, so nothing is written twice.
    """
    families = list(cell_ops.warn_missing_families(job, store.table.family_names))
    first = store.last_load_seq() + 1
    run_ids = {c: str(uuid.uuid5(uuid.NAMESPACE_URL, f"{job.name}/{c}")) for c in todo}
    runs = []
    folders = resolve_paths(spark, {job.name: (job.source_base, segments_json(job.source_segments))}, todo)
    for i, c in enumerate(todo):
        runs.append((source.relative(folders[i][job.name]), first + i, Clock(c).epoch_ms, run_ids[c], c))
    plan = rows_frame(spark, [r[:4] for r in runs], "folder string, load_seq bigint, load_ts bigint, run_id string")

    # Each folder is read once; the plan has one row for each run of this pass.
    records = source.read_folders([r[0] for r in runs], job.columns, job.delimiter, job.has_header)
    records = records.withColumn("folder", folder_of(F.col("path"))).join(plan, "folder")
    checked = records.withColumn("reason", set_aside_reason(job.key_column, families)).persist()
    try:
        stats = {
            (r["load_seq"], r["ok"]): r["count"]
            for r in checked.groupBy("load_seq", F.col("reason").isNull().alias("ok")).count().collect()
        }
        write_quarantine(
            checked.filter(F.col("reason").isNotNull()).drop("folder"),
            f"{store.root}/quarantine/backfill-{uuid.uuid4().hex[:12]}",
        )
        good = checked.filter(F.col("reason").isNull()).drop("reason")
        cells = build_cells(good, job, families, F.col("load_ts"), keep=("load_seq", "load_ts"))
        ids = store.write_loads(cells.drop("load_ts"), loads=[r[1] for r in runs])
    finally:
        checked.unpersist()
    events = []
    for folder, seq, load_ts, run_id, clock in runs:
        good_n, bad_n = stats.get((seq, True), 0), stats.get((seq, False), 0)
        events.append(RunEvent(run_id=run_id, job_name=job.name, as_of=_ts(clock), load_ts=load_ts,
                               status="published", load_seq=seq, publish=ids[seq],
                               staged_path=f"{store.cells_dir}/publish={ids[seq]}", records=good_n + bad_n,
                               set_aside=bad_n, cells=good_n * len(families)))
    store.append_events([replace(e, status="staged", load_seq=None, publish=None) for e in events])
    store.append_events(events, one_by_one=True)
    return [r[1] for r in runs]


def rebuild_from_batches(store: TableStore, staged_cells: DataFrame, runs: DataFrame) -> list[int]:
    """Replay every retained staged batch as a load, in run clock order, in one publish.

    The rebuilt loads replace whatever the table held; nothing else is read.
    """
    spark = store.spark
    batches = staged_cells.select("batch").distinct()
    ordered = (
        batches.join(runs.select(F.col("staged_path").alias("batch"), "run_id", "as_of", "job_name", "load_ts"), "batch", "left")
        .orderBy(F.col("as_of").asc_nulls_last(), F.col("run_id").asc_nulls_last(), "batch")
        .collect()
    )
    order = rows_frame(spark, [(r["batch"], i) for i, r in enumerate(ordered)], "batch string, batch_index int")
    cells = staged_cells.join(order, "batch").select(*CELL_COLUMNS, "bucket", "batch_index")
    events = [
        RunEvent(run_id=r["run_id"] or f"batch:{r['batch']}", job_name=r["job_name"], as_of=r["as_of"],
                 load_ts=r["load_ts"], staged_path=r["batch"], note="rebuild")
        for r in ordered
    ]
    return publish_cells(store, cells, events, replaces=True)


def compact(store: TableStore, as_of_ms: int, run_id: str) -> int:
    """Rewrite the table as one load of exactly the cells reads still see, laid out by region.

    The rewrite replaces every earlier file in one log append.
    """
    visible = store.snapshot(as_of_ms)
    cells = visible.withColumn("bucket", F.lit(0)).withColumn("batch_index", F.lit(0))
    ev = RunEvent(run_id=run_id, job_name="compaction", note=f"visible at {as_of_ms}")
    return publish_cells(store, cells, [ev], replaces=True)[0]


def resplit(store: TableStore, new_start_keys, run_id: str) -> TableStore:
    """Move every stored cell, unchanged and with its load number, to new region start keys.

    Files are rewritten per (family, new region), so none crosses a new start
    key; the new files replace the old ones in one log append.  Returns the
    store under the new keys.
    """
    moved = TableStore(store.spark, store.root, store.table.with_start_keys(new_start_keys),
                       store.imported_cells, store.imported_runs)
    cells = store.stored_cells().withColumn("bucket", F.lit(0))
    ids = moved.write_loads(cells, one_folder=True)
    folder = next(iter(ids.values()))
    moved.publish([RunEvent(run_id=run_id, job_name="resplit", status="published", publish=folder, replaces=True,
                            note="re-split to " + str(len(new_start_keys)) + " regions",
                            start_keys=list(moved.table.start_keys))])
    return moved


def take_over(store: TableStore, cells: DataFrame) -> list[int]:
    """Write cells kept elsewhere into the table's own files, each load in its own folder and under its own number.

    Where the store was opened over those cells, its own files replace them.
    """
    loads = sorted(int(r[0]) for r in cells.select("load_seq").distinct().collect())
    ids = store.write_loads(cells.select(*CELL_COLUMNS, "load_seq").withColumn("bucket", F.lit(0)), loads=loads)
    imported = store.imported_cells is not None and store.view().imported
    store.publish([
        RunEvent(run_id=f"take over load {n}", job_name="take over", status="published", load_seq=n, publish=ids[n],
                 replaces=imported and n == loads[0])
        for n in loads
    ])
    return loads


def retain_batches(store: TableStore, staged_cells: DataFrame) -> dict[str, str]:
    """Write batches kept as a table of staged cells as retained staged folders; returns each batch's folder.

    They keep their regions and file slots, and are not published.
    """
    root = made_here(store.spark, f"{store.root}/retained/{uuid.uuid4().hex[:12]}")
    cells = staged_cells.withColumn("folder", F.md5("batch"))
    folders = {r["batch"]: f"{root}/folder={r['folder']}" for r in cells.select("batch", "folder").distinct().collect()}
    write_sorted_files(cells.drop("batch"), root, store.table.codecs, group="folder")
    store.append_events([
        RunEvent(run_id=f"retained {batch}", job_name="retain", status="retained", staged_path=path, note="retained batch")
        for batch, path in sorted(folders.items())
    ])
    return folders


def revert_load(store: TableStore, load_seq: int, reason: str = "") -> bool:
    """Take one load out of the table, so that reads show again what it had replaced or hidden.

    Other loads stay, later ones too, and the number is never given again.
    The load's run is logged as reverted, so a backfill would run its hour anew.
    Returns False, and changes nothing, if the load is reverted already.  A
    load whose cells a later compaction has merged cannot be told apart any more.
    """
    view = store.view()
    if load_seq in view.reverted:
        return False
    merged = store.events().where(F.col("replaces") & (F.col("load_seq") > load_seq) & (F.col("job_name") != "take over"))
    if not merged.isEmpty():
        raise ValueError(f"load {load_seq} was merged with others after it was published")
    run = store.runs().where(F.col("load_seq") == load_seq).orderBy("run_id").first()
    if run is None and store.stored_cells().where(F.col("load_seq") == load_seq).isEmpty():
        raise ValueError(f"table {store.table.name} has no load {load_seq}")
    known = {k: run[k] for k in ("run_id", "job_name", "as_of", "load_ts")} if run else {"run_id": f"load {load_seq}"}
    store.publish([RunEvent(**known, status="reverted", load_seq=load_seq, reverts=load_seq, note=reason)])
    return True


def export_changes(store: TableStore, reader: str, as_of_ms: int, path: str) -> DataFrame:
    """Write what changed for ``reader`` since its last export to ``path``, and note this one in the run log.

    The first export holds every visible cell.  The earlier state is read from
    the table's own log and files, so nothing is copied for it.  Keys erased in
    between are in neither state: erase them from the reader's copy by the
    same list.  An export that stops half-way is repeated by the next one.
    """
    run_id = f"export to {reader}"
    last = store.events().where(F.col("run_id") == run_id).orderBy(F.desc("event_ms")).select("load_ts", "note").first()
    here = store.events().agg(F.max("event_ms")).first()[0] or 0
    new = store.snapshot(as_of_ms, up_to_event=here)
    old = store.snapshot(last["load_ts"], up_to_event=int(last["note"])) if last else new.limit(0)
    table_changes(old, new).write.parquet(path)
    store.append_events([RunEvent(run_id=run_id, job_name="export", status="exported", load_ts=as_of_ms, note=str(here))])
    return store.spark.read.parquet(path)
