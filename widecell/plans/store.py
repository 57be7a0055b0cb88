"""A wide-column table kept as Parquet files and an append-only run log.

Layout below the table's root::

    cells/publish=<load>-<id>/family=F/region=R/bucket=B/part-*.parquet
    log/                  run log events, one small Parquet file per append
    quarantine/<run_id>/  records or cells set aside by a run, with reasons

A load's files are written first and become part of the table only when a
log event names their ``publish`` folder, or names a staged folder to read
in place (``links``, for a batch staged under the table's current start
keys, so it is not written twice), so readers never see half a load:
publishing is one append to the log.  Files in folders no event names (left
by a stopped run) are ignored.  An event that replaces the table (a
compaction or re-split) makes every earlier folder invisible at once.

A table can start from cells kept elsewhere (``imported_cells``, with their
``load_seq``) and an earlier run log (``imported_runs``); the store adds its
own loads on top.  Loads are numbered on from the highest number in either
log.

Cells are written sorted per file slot, with keys, qualifiers and values as
UTF-8 bytes; the read path decodes them.

An event can also take one load out of the table (``reverts``), or replace
single files by rewritten ones (see ``widecell.plans.erasure``): ``rewrites``
pairs each folder with the one that holds what is left of those files, which is
visible whenever the first is.

One writer at a time appends to a table's log (one job runner per table);
readers may run at any time.
"""

from __future__ import annotations

import os
import re
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widecell.functions.columns import from_utf8
from widecell.functions.storage import made_here
from widecell.operators import layout, retention
from widecell.operators.cells import CELL_COLUMNS
from widecell.sinks.files import write_sorted_files
from widecell.spec import TableSpec
from widecell.functions.frames import rows_frame

LOG_SCHEMA = (
    "run_id string, job_name string, as_of timestamp, load_ts bigint, status string, staged_path string, "
    "load_seq bigint, publish string, replaces boolean, records bigint, set_aside bigint, cells bigint, "
    "event_ms bigint, note string, links string, start_keys array<string>, reverts bigint, rewrites string, files string, "
    "progress string"
)
CELLS_SCHEMA = (
    "row_key binary, qualifier binary, ts bigint, value binary, load_seq bigint, "
    "publish string, family string, region int, bucket int"
)
LOG_FIELDS = [f.split(" ")[0] for f in LOG_SCHEMA.split(", ")]


def _bare(path: str) -> str:
    """A path without its URI scheme, the form both logged and listed paths are compared in."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//)?", "", path).rstrip("/")


def _with_rewrites(folders: list[str], rewrites: list[str]) -> list[str]:
    """``folders`` and those that erasures wrote for some of their files; ``rewrites`` holds ``old|new`` in order."""
    out, known = list(folders), {_bare(f) for f in folders}
    for old, _, new in (pair.partition("|") for pair in rewrites):
        if _bare(old) in known:
            out.append(new)
            known.add(_bare(new))
    return out


def _in_range(key: Column, start: str | None, stop: str | None, stored: bool = False) -> Column:
    """Whether a key lies from ``start`` to before ``stop``; stored keys are UTF-8 bytes."""
    bound = (lambda k: F.lit(k.encode("utf-8"))) if stored else F.lit
    inside = F.lit(True)
    if start is not None:
        inside = inside & (key >= bound(start))
    if stop is not None:
        inside = inside & (key < bound(stop))
    return inside


@dataclass
class RunEvent:
    run_id: str
    job_name: str | None = None
    as_of: object = None
    load_ts: int | None = None
    status: str | None = None
    staged_path: str | None = None
    load_seq: int | None = None
    publish: str | None = None
    replaces: bool = False
    records: int | None = None
    set_aside: int | None = None
    cells: int | None = None
    note: str | None = None
    links: str | None = None
    start_keys: list[str] | None = None
    reverts: int | None = None
    rewrites: str | None = None
    files: str | None = None
    progress: str | None = None


@dataclass
class View:
    """What a read finds: load folders, staged folders read in place, and what no longer counts."""

    folders: list[str]
    links: list[tuple[str, int]]
    imported: bool
    reverted: list[int]
    replaced_files: list[str]  # folders that list files replaced by an erasure and not yet removed


class TableStore:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: TableSpec,
        imported_cells: DataFrame | None = None,
        imported_runs: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = table
        self.imported_cells = imported_cells
        self.imported_runs = imported_runs
        self.cells_dir = f"{self.root}/cells"
        self.log_dir = f"{self.root}/log"

    # -- run log -------------------------------------------------------------

    def read_if_present(self, path: str, schema: str) -> DataFrame | None:
        """The Parquet data at ``path``, or None when nothing has been written there yet."""
        # A cheap check for local folders (file: paths, or any path in local
        # mode); other file systems are asked by the read itself.
        is_local = path.startswith("file:") or (
            "://" not in path and (self.spark.sparkContext.master or "").startswith("local")
        )
        if is_local and not os.path.exists(re.sub(r"^file:(//)?", "", path)):
            return None
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e):
                raise
            return None

    def events(self) -> DataFrame:
        """Every event of the store's own log."""
        df = self.read_if_present(self.log_dir, LOG_SCHEMA)
        return df if df is not None else rows_frame(self.spark, [], LOG_SCHEMA)

    def append_events(self, events: list[RunEvent], one_by_one: bool = False) -> None:
        """Append events in one small file, or each in its own; this is the step that publishes.

        Events are numbered by the clock, but always above every logged one:
        a large append reaches ahead of the clock, and what follows it must
        still sort after it.
        """
        if not events:
            return
        last = self.events().agg(F.max("event_ms")).first()[0]
        now = max(time.time_ns() // 1_000_000, (last or 0) + 1)
        rows = []
        for i, e in enumerate(events):
            d = dict(e.__dict__)
            d["event_ms"] = now + i
            rows.append(tuple(d.get(f) for f in LOG_FIELDS))
        for part in [[row] for row in rows] if one_by_one else [rows]:
            rows_frame(self.spark, part, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_dir)

    def runs(self) -> DataFrame:
        """Latest state of every run: the imported log overlaid by the store's events."""
        own = self.events()
        frames = [own]
        if self.imported_runs is not None:
            imp = self.imported_runs.select(
                "run_id", "job_name", F.col("as_of").cast("timestamp").alias("as_of"), "load_ts", "status",
                "staged_path", "load_seq",
            )
            for f in LOG_FIELDS:
                if f not in imp.columns:
                    imp = imp.withColumn(f, F.lit(0 if f == "event_ms" else None))
            frames.append(imp.select(*[F.col(f).cast(t) for f, t in _log_types()]))
        allrows = frames[0]
        for f in frames[1:]:
            allrows = allrows.unionByName(f)
        w = Window.partitionBy("run_id").orderBy(F.col("event_ms").desc())
        return allrows.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")

    def with_logged_start_keys(self) -> TableStore:
        """This store under the start keys its log last recorded (by a re-split), if any.

        A re-split records the new keys in the same event that replaces the
        table's files, so keys and files always change together.
        """
        rows = (
            self.events().filter(F.col("start_keys").isNotNull())
            .orderBy(F.col("event_ms").desc()).select("start_keys").limit(1).collect()
        )
        if not rows:
            return self
        return TableStore(self.spark, self.root, self.table.with_start_keys(rows[0][0]),
                          self.imported_cells, self.imported_runs)

    def last_load_seq(self) -> int:
        """The highest load number either run log knows; the next load gets one more."""
        seqs = self.events().select(F.col("load_seq").cast("long"))
        if self.imported_runs is not None:
            seqs = seqs.unionByName(self.imported_runs.select(F.col("load_seq").cast("long")))
        return int(seqs.agg(F.max("load_seq")).first()[0] or 0)

    # -- cells ----------------------------------------------------------------

    def view(self, up_to_load: int | None = None, up_to_event: int | None = None) -> View:
        """What reads see of the table, now, right after an earlier load or up to a log event (its ``event_ms``).

        A read of an earlier load ends at the first replacement (compaction or
        re-split) after it: the files from before still hold its cells.  Loads
        reverted after that load still count for it; erased keys never do.
        """
        ev = (
            self.events()
            .filter("coalesce(publish, links, rewrites, cast(reverts as string)) is not null or status = 'files removed'")
            .select("run_id", "status", "publish", "links", "load_seq", "replaces", "event_ms", "reverts", "rewrites", "files")
            .collect()
        )
        ev.sort(key=lambda r: r["event_ms"])
        view = View([], [], True, [], [])
        rewrites = [pair for r in ev for pair in (r["rewrites"] or "").split(";") if pair]
        removed = {r["run_id"] for r in ev if r["status"] == "files removed"}
        view.replaced_files = [r["files"] for r in ev if r["status"] == "erased" and r["run_id"] not in removed]
        reached = [i for i, r in enumerate(ev) if up_to_load is not None and r["reverts"] is None and 0 < (r["load_seq"] or 0) <= up_to_load]
        for i, r in enumerate(ev):
            if up_to_event is not None and r["event_ms"] > up_to_event:
                break
            if r["replaces"] and up_to_load is not None and (r["load_seq"] or 0) > up_to_load:
                break
            if r["reverts"] is not None and (up_to_load is None or i < max(reached, default=0)):
                view.reverted.append(int(r["reverts"]))
            if r["replaces"]:
                view.folders, view.links, view.imported = [], [], False
            if r["publish"]:
                view.folders += _with_rewrites([r["publish"]], rewrites)
            if r["links"]:
                view.links += [(p, int(r["load_seq"])) for p in _with_rewrites(r["links"].split(";"), rewrites)]
        return view

    def _visible_folders(self, up_to_load: int | None = None) -> tuple[list[str], list[tuple[str, int]], bool]:
        """Publish folders and linked staged folders reads see, and whether imported cells are visible."""
        view = self.view(up_to_load)
        return view.folders, view.links, view.imported

    def batch_folders(self, staged_path: str) -> list[str]:
        """The folders that hold a staged batch: its own, and those with what erasures left of its files."""
        rewrites = self.events().where("rewrites != ''").orderBy("event_ms").select("rewrites").collect()
        return _with_rewrites(staged_path.split(";"), [pair for r in rewrites for pair in r[0].split(";")])

    def without_replaced_files(self, cells: DataFrame, replaced: list[str]) -> DataFrame:
        """``cells`` of files that no erasure has replaced; the list is as short as a listing of those files."""
        if not replaced:
            return cells
        files = self.spark.read.schema("file string").parquet(*replaced)
        return cells.withColumn("file", F.col("_metadata.file_path")).join(files, "file", "left_anti").drop("file")

    def _linked_cells(self, links: list[tuple[str, int]], replaced: list[str], keys: tuple) -> DataFrame:
        """Cells of staged folders published in place, each with its load number.

        One scan reads every linked folder.  Linked folders can sit below
        folders that look like partitions (``d=.../``), so partition discovery
        is off and each file's family, region and bucket are taken from its
        own path; its folder finds its load number in a join with the
        link list.
        """
        mapping = rows_frame(self.spark, [(_bare(p), seq) for p, seq in links], "batch string, load_seq bigint")
        df = self.linked_rows([p for p, _ in links], replaced).filter(_in_range(F.col("row_key"), *keys, stored=True))
        return df.join(mapping, "batch").select(
            from_utf8(F.col("row_key")).alias("row_key"),
            "family",
            from_utf8(F.col("qualifier")).alias("qualifier"),
            "ts",
            from_utf8(F.col("value")).alias("value"),
            "load_seq",
            "region",
            "bucket",
        )

    def linked_rows(self, paths: list[str], replaced: list[str] = ()) -> DataFrame:
        """Stored rows of staged folders with their folder, family, region and bucket from each file's path."""
        file_path = F.col("_metadata.file_path")
        layout_match = "^(.*)/family=([^/]*)/region=([^/]*)/bucket=([^/]*)/[^/]*$"

        def unescape(c):
            # Percent-decoding that keeps a literal "+".
            return F.url_decode(F.regexp_replace(c, "\\+", "%2B"))

        def part(i: int):
            # File paths are URIs over partition values that are themselves escaped.
            return unescape(unescape(F.regexp_extract(file_path, layout_match, i)))

        rows = (
            self.spark.read.schema("row_key binary, qualifier binary, ts bigint, value binary")
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )
        return (
            self.without_replaced_files(rows.select("*", "_metadata"), list(replaced))
            .select(
                "*",
                F.regexp_replace(unescape(F.regexp_extract(file_path, layout_match, 1)), "^[A-Za-z][A-Za-z0-9+.-]*:(//)?", "")
                .alias("batch"),
                part(2).alias("family"),
                part(3).cast("int").alias("region"),
                part(4).cast("int").alias("bucket"),
            )
        )

    def stored_cells(
        self, with_layout: bool = False, up_to_load: int | None = None, start_key: str | None = None,
        stop_key: str | None = None, up_to_event: int | None = None,
    ) -> DataFrame:
        """Every stored cell with its ``load_seq`` (and its region and bucket with ``with_layout``).

        With ``up_to_load`` only cells of that load and earlier ones are read,
        which is the table as it stood right after that load.  ``start_key``
        (included) and ``stop_key`` (excluded) bound the row keys by UTF-8
        bytes; files are sorted by key and both bounds reach the scan, which
        skips what lies outside.
        """
        view, keys = self.view(up_to_load, up_to_event), (start_key, stop_key)
        folders, links, imported = view.folders, view.links, view.imported
        cols = [*CELL_COLUMNS, "load_seq"] + (["region", "bucket"] if with_layout else [])
        frames = []
        if imported and self.imported_cells is not None:
            imp = self.imported_cells
            if with_layout:
                imp = layout.assign_region(imp, self.table.start_keys).withColumn("bucket", F.lit(None).cast("int"))
            frames.append(imp.filter(_in_range(F.col("row_key"), *keys)).select(*cols))
        if folders:
            own = self.read_if_present(self.cells_dir, CELLS_SCHEMA)
            if own is not None:
                own = own.filter(F.col("publish").isin(folders) & _in_range(F.col("row_key"), *keys, stored=True))
                own = self.without_replaced_files(own, view.replaced_files).select(
                    from_utf8(F.col("row_key")).alias("row_key"),
                    "family",
                    from_utf8(F.col("qualifier")).alias("qualifier"),
                    "ts",
                    from_utf8(F.col("value")).alias("value"),
                    "load_seq",
                    "region",
                    "bucket",
                )
                frames.append(own.select(*cols))
        if links:
            frames.append(self._linked_cells(links, view.replaced_files, keys).select(*cols))
        if not frames:
            schema = "row_key string, family string, qualifier string, ts bigint, value string, load_seq bigint"
            if with_layout:
                schema += ", region int, bucket int"
            return rows_frame(self.spark, [], schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        if up_to_load is not None:
            out = out.filter(F.col("load_seq") <= F.lit(int(up_to_load)))
        if view.reverted:
            out = out.filter(~F.col("load_seq").isin(view.reverted))
        return out

    def file_report(self) -> DataFrame:
        """Per visible load folder, family and region: files, rows and bytes.

        Files are the table's own load folders and linked staged folders; a
        growing count of small files is the sign to compact.  Each file is
        counted once (its rows are summed per file first).
        """
        view = self.view()
        folders, links = view.folders, view.links
        frames = []
        meta = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")]
        if folders:
            own = self.read_if_present(self.cells_dir, CELLS_SCHEMA)
            if own is not None:
                own = own.filter(F.col("publish").isin(folders)).select("*", "_metadata")
                own = self.without_replaced_files(own, view.replaced_files)
                frames.append(own.select(F.col("publish").alias("folder"), "family", "region", *meta))
        if links:
            linked = self.linked_rows([p for p, _ in links], view.replaced_files)
            frames.append(linked.select(F.col("batch").alias("folder"), "family", "region", *meta))
        if not frames:
            return rows_frame(self.spark, [], "folder string, family string, region int, files bigint, "
                                                "rows bigint, bytes bigint")
        files = frames[0]
        for f in frames[1:]:
            files = files.unionByName(f)
        per_file = files.groupBy("folder", "family", "region", "file").agg(
            F.count(F.lit(1)).alias("rows"), F.max("size").alias("size"))
        return per_file.groupBy("folder", "family", "region").agg(
            F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"), F.sum("size").alias("bytes"))

    def snapshot(
        self, as_of_ms: int, keep_load_seq: bool = False, up_to_load: int | None = None,
        start_key: str | None = None, stop_key: str | None = None, up_to_event: int | None = None,
    ) -> DataFrame:
        """The table as a read at ``as_of_ms`` returns it, optionally as it stood after one load, or a range of keys."""
        cells = self.stored_cells(False, up_to_load, start_key, stop_key, up_to_event)
        return retention.read_snapshot(cells, self.table, as_of_ms, keep_load_seq)

    # -- writes ---------------------------------------------------------------

    def write_loads(
        self, cells: DataFrame, load_col: str = "load_seq", one_folder: bool = False, loads: list[int] | None = None,
        placed: bool = False,
    ) -> dict[int, str]:
        """Write cells of one or more loads, routed to the table's current regions.

        ``cells`` carries ``bucket`` and each cell's load number in
        ``load_col``; the number is stored with the cell, as a per-cell
        sequence number.  Each load gets its own publish folder, or with
        ``one_folder`` (a rewrite of many loads) all share one, so files are
        per slot rather than per load and slot.  Returns the publish folder
        of each load; nothing is visible until :meth:`publish` logs them.
        ``loads`` lists the load numbers when the caller knows them; ``placed`` is
        that of :func:`~widecell.sinks.files.write_sorted_files`.
        """
        if loads is None:
            loads = sorted(int(r[0]) for r in cells.select(load_col).distinct().collect())
        attempt = uuid.uuid4().hex[:12]
        if one_folder:
            shared = f"{max(loads) if loads else 0:010d}-{attempt}"
            ids = {n: shared for n in loads}
            folder = F.lit(shared)
        else:
            # One folder per load: the load number, then one suffix for this write.
            ids = {n: f"{n:010d}-{attempt}" for n in loads}
            folder = F.concat(F.lpad(F.col(load_col).cast("string"), 10, "0"), F.lit("-" + attempt))
        routed = (
            layout.assign_region(cells, self.table.start_keys)
            .withColumn("publish", folder)
            .withColumn("load_seq", F.col(load_col).cast("long"))
        )
        for name in set(ids.values()):
            made_here(self.spark, f"{self.cells_dir}/publish={name}")
        if len(set(ids.values())) == 1:
            # One folder needs no group, so Spark sizes its files by the data.
            write_sorted_files(routed, f"{self.cells_dir}/publish={next(iter(ids.values()))}", self.table.codecs, mode="append", extra=("load_seq",), placed=placed)
        else:
            write_sorted_files(routed, self.cells_dir, self.table.codecs, mode="append", group="publish", extra=("load_seq",), placed=placed)
        return ids

    def publish(self, events: list[RunEvent]) -> None:
        """Make written loads part of the table in one log append."""
        self.append_events(events)


def _log_types():
    return [tuple(f.split(" ")) for f in LOG_SCHEMA.split(", ")]
