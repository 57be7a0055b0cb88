"""Declarative job and table specifications.

A load job says where its delimited source files live, how to split them into
columns, which column is the row key and, per column family, how to build a
cell's qualifier and value.  A table spec says which families a wide-column
table has, how many versions and how long each family keeps cells, and where
the table's regions start.

Specs are small driver-side values.  They are read from the job-definition
tables (one row per job, one per job family, one per table family and one per
region) by filtering on the job or table name, so only the few rows of one job
or table ever reach the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tags of a recipe part: TEXT means the token itself, VALUE the record field
# named by the token.
TEXT = "TEXT"
VALUE = "VALUE"
TAGS = (TEXT, VALUE)

# Files per region are capped, so one region never fans out into more files.
MAX_FILES_PER_REGION = 32


class SpecError(ValueError):
    """A job or table specification that cannot run."""


@dataclass(frozen=True)
class Part:
    """One recipe part: a constant token (TEXT) or a record field (VALUE)."""

    token: str
    tag: str

    def __post_init__(self) -> None:
        if self.tag not in TAGS:
            raise SpecError(f"unknown tag {self.tag!r} for token {self.token!r}; use TEXT or VALUE")


@dataclass(frozen=True)
class PathSegment:
    """One folder level of a path template: ``key=value/`` or ``value/``.

    ``type`` is ``date`` (any case) for a relative date written
    ``-d DAYS -h HOURS -f PATTERN``, anything else for literal text.
    """

    key: str
    value: str | None
    type: str = "text"


@dataclass(frozen=True)
class FamilySpec:
    """How one column family turns a record into a cell."""

    name: str
    qualifier_parts: tuple[Part, ...]
    value_part: Part
    files_per_region: int = 1
    dest_base: str | None = None
    dest_segments: tuple[PathSegment, ...] = ()

    @property
    def buckets(self) -> int:
        return files_to_buckets(self.files_per_region)


@dataclass(frozen=True)
class JobSpec:
    """A declarative load job."""

    name: str
    source_base: str
    source_segments: tuple[PathSegment, ...]
    delimiter: str
    columns: tuple[str, ...]
    key_column: str
    table_name: str
    qualifier_separator: str
    has_header: bool = False
    gzip: bool = False
    families: tuple[FamilySpec, ...] = ()

    def validate(self) -> None:
        if not self.columns:
            raise SpecError(f"job {self.name}: no columns")
        if self.key_column not in self.columns:
            raise SpecError(f"job {self.name}: key column {self.key_column!r} is not a column")
        for fam in self.families:
            for part in (*fam.qualifier_parts, fam.value_part):
                if part.tag == VALUE and part.token not in self.columns:
                    raise SpecError(f"job {self.name}, family {fam.name}: unknown column {part.token!r}")
            files_to_buckets(fam.files_per_region)


@dataclass(frozen=True)
class FamilyRules:
    """Retention of one table family."""

    name: str
    max_versions: int = 1
    ttl_seconds: int | None = None
    compression: str = "SNAPPY"


@dataclass(frozen=True)
class TableSpec:
    """A wide-column table: its families and its region start keys."""

    name: str
    families: tuple[FamilyRules, ...]
    start_keys: tuple[str, ...] = ("",)

    def __post_init__(self) -> None:
        keys = self.start_keys
        if not keys:
            raise SpecError(f"table {self.name}: no regions")
        raw = [k.encode("utf-8") for k in keys[1:]]
        if any(a >= b for a, b in zip(raw, raw[1:])):
            raise SpecError(f"table {self.name}: start keys are not strictly increasing")

    @property
    def family_names(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.families)

    def rules(self, family: str) -> FamilyRules:
        for f in self.families:
            if f.name == family:
                return f
        raise KeyError(family)

    @property
    def codecs(self) -> dict[str, str]:
        """Each family's compression codec, as Parquet names it."""
        return {f.name: (f.compression or "NONE").lower() for f in self.families}

    def with_start_keys(self, start_keys) -> TableSpec:
        return TableSpec(self.name, self.families, tuple(start_keys))


@dataclass(frozen=True)
class Clock:
    """One run's clock, in UTC, resolved once and reused by every step."""

    iso: str  # "YYYY-MM-DD HH:MM:SS"

    @property
    def epoch_ms(self) -> int:
        from datetime import datetime, timezone

        dt = datetime.strptime(self.iso, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
        return int(dt.timestamp() * 1000)


def files_to_buckets(files_per_region: int, cap: int = MAX_FILES_PER_REGION) -> int:
    """Number of file slots per region: the request capped at ``cap``."""
    if files_per_region is None or files_per_region < 1:
        raise SpecError(f"files per region must be at least 1, got {files_per_region}")
    return min(int(files_per_region), cap)


def decode_delimiter(text: str) -> str:
    """Turn an escaped delimiter such as the two characters ``\\t`` into the character."""
    escapes = {"\\t": "\t", "\\n": "\n", "\\r": "\r", "\\\\": "\\", "\\0": "\0"}
    return escapes.get(text, text)


def parse_segments(text: str | None) -> tuple[PathSegment, ...]:
    """Parse a JSON list of ``{key, value, type}``; ``''``, ``[]`` and null mean none."""
    if text is None or not str(text).strip():
        return ()
    items = json.loads(text)
    if not isinstance(items, list):
        raise SpecError(f"path segments must be a JSON list, got {text!r}")
    # A missing value stays null, so resolving the template reports it.
    return tuple(
        PathSegment(str(i.get("key") or ""), i.get("value"), str(i.get("type") or "text"))
        for i in items
    )


def segments_json(segments) -> str:
    return json.dumps([{"key": s.key, "value": s.value, "type": s.type} for s in segments])


def _part(row) -> Part:
    return Part(row["token"], row["tag"])


def _first_per_key(df: DataFrame, key: str) -> list:
    """The rows of one job's or table's definition, one per ``key`` (repeats are copies), sorted by it."""
    first = {}
    for r in df.collect():
        first.setdefault(r[key], r)
    return [first[k] for k in sorted(first)]


def load_job_spec(load_jobs: DataFrame, job_families: DataFrame, job_name: str) -> JobSpec:
    """Read one job's definition; only that job's rows reach the driver."""
    jobs = load_jobs.filter(F.col("job_name") == job_name).limit(2).collect()
    if len(jobs) != 1:
        raise SpecError(f"job {job_name!r}: expected one definition, found {len(jobs)}")
    job = jobs[0]
    fams = _first_per_key(job_families.filter(F.col("job_name") == job_name), "family")
    families = tuple(
        FamilySpec(
            name=r["family"],
            qualifier_parts=tuple(_part(p) for p in r["qualifier_parts"]),
            value_part=_part(r["value_part"]),
            files_per_region=r["files_per_region"],
            dest_base=r["dest_base"],
            dest_segments=parse_segments(r["dest_segments"]),
        )
        for r in fams
    )
    spec = JobSpec(
        name=job["job_name"],
        source_base=job["source_base"],
        source_segments=parse_segments(job["source_segments"]),
        delimiter=decode_delimiter(job["delimiter"]),
        columns=tuple(job["columns_in_order"]),
        key_column=job["key_column"],
        table_name=job["table_name"],
        qualifier_separator=job["qualifier_separator"],
        has_header=bool(job["has_header"]),
        gzip=bool(job["gzip"]),
        families=families,
    )
    spec.validate()
    return spec


def load_table_spec(table_families: DataFrame, region_bounds: DataFrame | None, table_name: str) -> TableSpec:
    """Read one table's families and start keys."""
    fams = _first_per_key(table_families.filter(F.col("table_name") == table_name), "family")
    if not fams:
        raise SpecError(f"table {table_name!r} has no families")
    rules = tuple(
        FamilyRules(r["family"], int(r["max_versions"]), None if r["ttl_seconds"] is None else int(r["ttl_seconds"]),
                    r["compression"])
        for r in fams
    )
    keys: tuple[str, ...] = ("",)
    if region_bounds is not None:
        bounds = region_bounds.filter(F.col("table_name") == table_name).select("region", "start_key")
        rows = _first_per_key(bounds, "region")
        if rows:
            if [r["region"] for r in rows] != list(range(len(rows))):
                raise SpecError(f"table {table_name!r}: regions are not numbered 0..{len(rows) - 1}")
            keys = tuple(r["start_key"] for r in rows)
    return TableSpec(table_name, rules, keys)
