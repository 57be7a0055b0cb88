"""Records to cells, and the shapes cells take.

A cell is ``(row_key, family, qualifier, ts, value)``; a table keeps cells in
long form because qualifiers are data values and unbounded in number.  A wide
row is one row per key with ``families: map<family, array<struct<qualifier,
ts, value>>>``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from widecell.functions.columns import cell_value, composite_qualifier, row_key, utf8
from widecell.spec import FamilySpec, JobSpec

log = logging.getLogger(__name__)

CELL_COLUMNS = ("row_key", "family", "qualifier", "ts", "value")
COORDINATES = ("row_key", "family", "qualifier", "ts")
CELL_STRUCT = "struct<qualifier:string,ts:bigint,value:string>"


def derive_row_key(records: DataFrame, key_column: str) -> DataFrame:
    """The row key of each record: its key column exactly as read."""
    return records.select(row_key(key_column).alias("row_key"))


def family_cell(family: FamilySpec, separator: str) -> Column:
    """One family's cell of a record, as ``struct<family, qualifier, value>``."""
    return F.struct(
        F.lit(family.name).alias("family"),
        composite_qualifier(family.qualifier_parts, separator).alias("qualifier"),
        cell_value(family.value_part).alias("value"),
    )


def fan_out_families(
    records: DataFrame,
    key_column: str,
    families: Sequence[FamilySpec],
    separator: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply every family's recipe to each record: N records give N x F cells.

    All families come out of one projection over one scan of the records, so
    the source is read once however many families the job has.  ``keep``
    names record columns to carry along (such as ``path``).
    """
    if not families:
        raise ValueError("no families to build")
    cells = F.inline(F.array(*[family_cell(f, separator) for f in families]))
    return records.select(*keep, row_key(key_column).alias("row_key"), cells)


def fan_out_job(records: DataFrame, job: JobSpec, families: Sequence[FamilySpec] | None = None,
                keep: Sequence[str] = ()) -> DataFrame:
    return fan_out_families(records, job.key_column, families or job.families, job.qualifier_separator, keep)


def stamp_cells(cells: DataFrame, load_ts) -> DataFrame:
    """Give every cell the run's one load time (epoch ms), a number or a Column."""
    ts = load_ts if isinstance(load_ts, Column) else F.lit(int(load_ts))
    return cells.withColumn("ts", ts.cast("long"))


def flatten_wide_rows(wide: DataFrame) -> DataFrame:
    """One cell per element of each family's array, timestamps as given.

    Null or empty arrays give no cells; nulls inside elements stay null.
    """
    per_family = wide.select("row_key", F.explode("families").alias("family", "cells"))
    return per_family.select("row_key", "family", F.inline("cells")).select(*CELL_COLUMNS)


def event_cells(events: DataFrame, family: str) -> DataFrame:
    """One cell per event: a user's events of a type are the versions of one qualifier.

    ``events`` has ``user_id``, ``event_type``, ``ts`` and ``props``.  The event's
    own time is the cell's, in UTC whatever the session's zone; times without a
    zone count as UTC.  A missing type is named ``null``; other nulls stay null.
    """
    at = F.col("ts")
    if isinstance(events.schema["ts"].dataType, TimestampNTZType):
        at = F.concat(at.cast("string"), F.lit("Z")).cast("timestamp")
    return events.select(
        F.col("user_id").cast("string").alias("row_key"),
        F.lit(family).alias("family"),
        F.concat(F.lit("event-"), F.coalesce("event_type", F.lit("null"))).alias("qualifier"),
        F.unix_millis(at).alias("ts"),
        F.col("props").alias("value"),
    )


def group_wide_rows(cells: DataFrame, order: str = "asc") -> DataFrame:
    """One nested row per row key, every cell kept, grouped by family.

    Arrays are sorted by qualifier, then ts (ascending, or descending with
    ``order="table"``), then value.  Cells are shuffled once, by row key, and
    both groupings run inside that partitioning.
    """
    if order == "table":
        entry = F.struct(F.col("qualifier"), (-F.col("ts")).alias("_nts"), F.col("ts"), F.col("value"))
    else:
        entry = F.struct("qualifier", "ts", "value")
    by_family = (
        cells.select(*CELL_COLUMNS)
        .repartition("row_key")
        .groupBy("row_key", "family")
        .agg(F.sort_array(F.collect_list(entry)).alias("cells"))
    )
    if order == "table":
        by_family = by_family.withColumn(
            "cells", F.transform("cells", lambda c: F.struct(c["qualifier"].alias("qualifier"), c["ts"].alias("ts"), c["value"].alias("value")))
        )
    return by_family.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("family", "cells"))).alias("families")
    )


def union_families(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenate cell sets by column name, keeping duplicates."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b), [f.select(*CELL_COLUMNS) for f in frames])


def keep_table_families(cells: DataFrame, families: Sequence[str], warn: bool = True) -> DataFrame:
    """Keep cells whose family the table has (exact, case-sensitive match).

    With ``warn`` the dropped family names are found first (a distinct over
    the family column only) and each is logged once.
    """
    allowed = list(families)
    dropped_filter = ~F.col("family").isin(allowed) | F.col("family").isNull()
    if warn:
        dropped = [r[0] for r in cells.filter(dropped_filter).select("family").distinct().collect()]
        for name in sorted(dropped, key=lambda x: (x is None, x or "")):
            log.warning("dropping cells of family %r: the table has no such family", name)
    return cells.filter(F.col("family").isin(allowed))


def warn_missing_families(job: JobSpec, table_families: Sequence[str]) -> tuple[FamilySpec, ...]:
    """The job's families the table has; each missing one is logged once."""
    kept = []
    for fam in job.families:
        if fam.name in table_families:
            kept.append(fam)
        else:
            log.warning("job %s: table %s has no family %r; its cells are dropped", job.name, job.table_name, fam.name)
    return tuple(kept)


def encode_cells(cells: DataFrame) -> DataFrame:
    """Byte cells for storage: key, qualifier and value as UTF-8; family stays text."""
    return cells.select(
        utf8(F.col("row_key")).alias("row_key"),
        F.col("family"),
        utf8(F.col("qualifier")).alias("qualifier"),
        F.col("ts"),
        utf8(F.col("value")).alias("value"),
    )
