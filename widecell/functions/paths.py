"""Path templates: a base location plus folder segments resolved at a clock.

A segment is ``{key, value, type}``.  Text segments add ``key=value/`` (or
``value/`` when the key is empty).  Date segments (type ``date`` in any case)
hold ``-d DAYS -h HOURS -f PATTERN``: the clock minus HOURS hours, then minus
DAYS days, formatted with PATTERN.  Runs of spaces collapse, ``-f`` takes the
rest of the text, and an empty or missing value means the clock's day as ``yyyy-MM-dd``.
Each segment shifts on its own, so at 00:10 ``-h 1`` gives hour 23 without
moving a day segment.

Clocks are ``TIMESTAMP_NTZ`` values holding UTC wall-clock time, so results do
not depend on the session time zone.  The same Column expression resolves one
run's folder on the driver and every job's folders in a table of jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from widecell.functions.frames import rows_frame

SEGMENTS_SCHEMA = "array<struct<key:string,value:string,type:string>>"
EPOCH_NTZ = "1970-01-01 00:00:00"


def utc_ntz(iso: str) -> Column:
    """A UTC clock literal such as ``2024-03-07 00:10:00`` as TIMESTAMP_NTZ."""
    return F.to_timestamp_ntz(F.lit(iso))


def ntz_from_instant(ts: Column) -> Column:
    """UTC wall-clock time of a TIMESTAMP column, independent of the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.to_timestamp_ntz(F.lit(EPOCH_NTZ)))


def epoch_ms_of_ntz(clock: Column) -> Column:
    """Epoch milliseconds of a UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_diff("MILLISECOND", F.to_timestamp_ntz(F.lit(EPOCH_NTZ)), clock)


def folder_parts(path: Column) -> list[Column]:
    """The ``d``, ``h`` and ``p`` values of a landed file's folder, empty where it has none."""
    folder = F.regexp_extract(path, "^(.*)/[^/]*$", 1)
    return [F.regexp_extract(folder, f"(?:^|/){key}=([^/]*)", 1).alias(key) for key in ("d", "h", "p")]


def landing_lag_seconds(path: Column, landed_at: Column) -> Column:
    """Whole seconds from the end of the hour that a file's folder names to its landing.

    A folder ``d=D/h=H`` covers the hour that starts at D H:00 UTC.  Null for
    a folder that names no hour.
    """
    day, hour, _ = folder_parts(path)
    hour_end = F.timestamp_add("HOUR", hour.try_cast("int") + 1, day.try_cast("date").cast("timestamp_ntz"))
    late = F.unix_micros(landed_at) - epoch_ms_of_ntz(hour_end) * F.lit(1000)
    return F.floor(late / F.lit(1_000_000)).cast("long")


def _parse_flags(seg: Column) -> Column:
    """Add the parsed pieces of a segment's value; each piece is computed once."""
    norm = F.regexp_replace(F.trim(seg["value"]), " +", " ")
    return F.struct(
        seg["key"].alias("key"),
        seg["value"].alias("value"),
        (F.lower(seg["type"]) == "date").alias("is_date"),
        (seg["value"].isNull() | (norm == "")).alias("empty"),
        norm.rlike("(^| )-f ").alias("has_f"),
        F.regexp_extract(norm, "(?:^| )-f (.*)$", 1).alias("pattern"),
        F.regexp_replace(norm, "(^| )-f .*$", "").alias("flags"),
    )


def _parse_numbers(seg: Column) -> Column:
    flags = seg["flags"]
    return seg.withField("has_d", flags.rlike("(^| )-d( |$)")).withField(
        "has_h", flags.rlike("(^| )-h( |$)")
    ).withField(
        "days", F.regexp_extract(flags, "(?:^| )-d ([^ ]*)", 1).try_cast("int")
    ).withField("hours", F.regexp_extract(flags, "(?:^| )-h ([^ ]*)", 1).try_cast("int"))


def _date_error(seg: Column) -> Column:
    return (
        F.when(seg["empty"], F.lit(None))
        .when(~seg["has_d"], F.lit("missing -d"))
        .when(~seg["has_h"], F.lit("missing -h"))
        .when(~seg["has_f"] | (F.trim(seg["pattern"]) == ""), F.lit("missing -f"))
        .when(seg["days"].isNull(), F.lit("bad number for -d"))
        .when(seg["hours"].isNull(), F.lit("bad number for -h"))
    )


def _resolve_segment(seg: Column, clock: Column) -> Column:
    """Folder text and error of one parsed segment."""
    key = seg["key"]
    error = F.when(seg["is_date"], _date_error(seg))
    shifted = F.timestamp_add("DAY", -seg["days"], F.timestamp_add("HOUR", -seg["hours"], clock))
    date_text = F.when(seg["empty"], F.date_format(clock, "yyyy-MM-dd")).otherwise(
        F.call_function("date_format", shifted, seg["pattern"])
    )
    text = F.when(seg["is_date"], date_text).otherwise(seg["value"])
    folder = F.when(key.isNull() | (key == ""), F.concat(text, F.lit("/"))).otherwise(
        F.concat(key, F.lit("="), text, F.lit("/"))
    )
    return F.struct(folder.alias("folder"), error.alias("error"), key.alias("key"), text.isNull().alias("missing"))


def _finish_segment(r: Column) -> Column:
    error = F.when(r["error"].isNotNull(), F.concat(F.lit("segment "), F.coalesce(r["key"], F.lit("")), F.lit(": "), r["error"]))
    error = F.coalesce(error, F.when(r["missing"], F.lit("segment without value")))
    return F.struct(F.when(error.isNull(), r["folder"]).alias("folder"), error.alias("error"))


def resolve_path_column(base: Column, segments_json: Column, clock: Column) -> Column:
    """``struct<path, error>``: the resolved folder, or null and the reason it cannot resolve.

    Segments ``''``, ``[]`` and null mean none.  A missing ``/`` is added to
    the base; a null or empty base is an error.
    """
    raw = F.trim(segments_json)
    none = segments_json.isNull() | (raw == "")
    parsed = F.when(none, F.array().cast(SEGMENTS_SCHEMA)).otherwise(F.from_json(segments_json, SEGMENTS_SCHEMA))
    steps = F.transform(F.transform(parsed, _parse_flags), _parse_numbers)
    resolved = F.transform(F.transform(steps, lambda g: _resolve_segment(g, clock)), _finish_segment)
    seg_error = F.try_element_at(F.filter(resolved, lambda r: r["error"].isNotNull()), F.lit(1))["error"]
    body = F.array_join(F.transform(resolved, lambda r: r["folder"]), "")
    base_dir = F.when(base.endswith("/"), base).otherwise(F.concat(base, F.lit("/")))
    error = (
        F.when(base.isNull() | (base == ""), F.lit("no base location"))
        .when(parsed.isNull(), F.lit("segments are not a JSON list"))
        .otherwise(seg_error)
    )
    return F.struct(F.when(error.isNull(), F.concat(base_dir, body)).alias("path"), error.alias("error"))


def resolve_paths(
    spark: SparkSession, templates: dict[str, tuple[str | None, str | None]], clocks: Sequence[str]
) -> list[dict[str, str]]:
    """The folders that named templates (base, segments) give at each clock; raises when one cannot resolve."""
    rows = [(i, name, base, segs, clock) for i, clock in enumerate(clocks) for name, (base, segs) in templates.items()]
    asked = rows_frame(spark, rows, "i int, name string, base string, segments string, clock string")
    path = resolve_path_column(F.col("base"), F.col("segments"), F.to_timestamp_ntz("clock"))
    found: list[dict[str, str]] = [{} for _ in clocks]
    for r in asked.select("i", "name", "clock", path.alias("r")).collect():
        if r["r"]["error"] is not None:
            raise ValueError(f"path of {r['name']} at {r['clock']} does not resolve: {r['r']['error']}")
        found[r["i"]][r["name"]] = r["r"]["path"]
    return found


def resolve_path(spark: SparkSession, base: str | None, segments_json: str | None, clock: str) -> str:
    """The folder that one template gives at one clock; raises when it cannot resolve."""
    return resolve_paths(spark, {base or "": (base, segments_json)}, [clock])[0][base or ""]
