"""Delimited text sources: landed score files read as records of nullable strings.

Records are named by the job's column order, never by a header and never by
schema inference.  Both readers give the same rows:

* :func:`read_delimited_files` reads files on any Hadoop file system with
  Spark's CSV reader.  Plain and gzip files can sit in one folder; the file
  extension picks the codec.
* :func:`records_from_lines` parses a table of landed lines (``path``,
  ``line_no``, ``line``), for landing areas that are kept as line tables.  It
  uses Spark's own CSV tokenizer (``from_csv``) with the same options, and
  applies the reader's file-level rules itself: blank or white-space-only
  lines give no row, a trailing carriage return belongs to the line end, and
  with a header the first non-blank line of each file is skipped.

Parsing rules (both readers): fields split on the delimiter; ``"`` quotes a
field; an empty field, quoted or not, is null; white space and case are kept;
short lines are padded with nulls and extra fields dropped; ``#`` starts no
comment; text is UTF-8 and never normalised.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from widecell.functions.columns import field
from widecell.functions.frames import rows_frame
from widecell.functions.storage import files_in

log = logging.getLogger(__name__)

# Characters the CSV reader treats as white space when it drops blank lines.
BLANK_LINE = "^[\\x00-\\x20]*$"


def string_schema(columns: Sequence[str]) -> StructType:
    """The declared all-string record schema, in column order."""
    if not columns:
        raise ValueError("a delimited source needs at least one column")
    if len(set(columns)) != len(columns):
        raise ValueError(f"column names repeat: {list(columns)}")
    return StructType([StructField(c, StringType(), True) for c in columns])


def csv_options(delimiter: str, extra: dict | None = None) -> dict:
    """Reader options shared by the file reader and the line parser."""
    if not delimiter:
        raise ValueError("empty delimiter")
    opts = {"sep": delimiter, "quote": '"', "escape": "\\", "mode": "PERMISSIVE"}
    if extra:
        opts.update(extra)
    return opts


def _fields(parsed: Column, schema: StructType) -> list[Column]:
    return [parsed[f.name].alias(f.name) for f in schema.fields]


def records_from_lines(
    lines: DataFrame,
    columns: Sequence[str],
    delimiter: str,
    header: bool = False,
    options: dict | None = None,
    keep_line_no: bool = False,
    carry: Sequence[str] = (),
    place_by: Sequence[str] = (),
) -> DataFrame:
    """Parse landed lines into records: ``path`` plus one string column per name.

    ``lines`` has ``path``, ``line_no`` and ``line``; a line listed twice
    (same path and line number) counts once.  Work is spread by (path,
    line_no), so one large file never lands in a single task.  ``carry``
    names per-file columns (such as a landing time) to keep on each record.

    With ``place_by`` (carried columns or record fields) the records come in
    ranges of those columns, one range a task.  The shuffle that finds copies
    does that too, so a writer that needs this order can do without its own.
    """
    schema = string_schema(columns)
    # The patterns are only tried on the few lines that can match them.
    line = F.col("line")
    text = F.when(line.contains("\r"), F.regexp_replace(line, "\r$", "")).otherwise(line)
    filled = lines.select("path", "line_no", text.alias("_text"), *carry)
    filled = filled.filter(F.col("_text").between("!", "~") | ~F.col("_text").rlike(BLANK_LINE))
    kept = filled if place_by else filled.distinct()
    if header:
        # Copies cannot change a minimum, so the raw lines name each file's header.
        headers = filled.groupBy("path").agg(F.min("line_no").alias("line_no"))
        kept = kept.join(headers, ["path", "line_no"], "left_anti")
    parsed = F.from_csv(F.col("_text"), schema.simpleString(), csv_options(delimiter, options))
    out = kept.select("path", "line_no", *carry, parsed.alias("_r"))
    out = out.select("path", "line_no", *carry, *_fields(F.col("_r"), schema))
    if place_by:
        out = out.repartitionByRange(*[field(c) for c in place_by], "path", "line_no").distinct()
    return out if keep_line_no else out.drop("line_no")


def read_delimited_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    delimiter: str,
    header: bool = False,
    root: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Read delimited files with the declared schema; ``path`` is each file's path.

    With ``root`` the path is given relative to it.  Gzip files are read by
    extension, so plain and compressed files can be read together.
    """
    schema = string_schema(columns)
    reader = spark.read.schema(schema).options(**csv_options(delimiter, options)).option("header", str(bool(header)).lower())
    df = reader.csv(paths if isinstance(paths, str) else list(paths))
    path = F.col("_metadata.file_path")
    if root is not None:
        prefix = root if root.endswith("/") else root + "/"
        path = F.regexp_replace(path, "^.*?" + re.escape(prefix.split("://")[-1].lstrip("/")), "")
    return df.select(path.alias("path"), *[F.col("`" + c + "`") for c in columns])


def folder_of(path: Column) -> Column:
    """The folder part of a relative file path, with its trailing ``/``."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)))


class LineTable:
    """A landing area kept as a table of lines with paths relative to its root."""

    def __init__(self, lines: DataFrame, root: str = ""):
        self.lines = lines
        self.root = root if (not root or root.endswith("/")) else root + "/"

    def relative(self, folder: str) -> str:
        """A resolved folder as a path below the landing root."""
        if self.root and folder.startswith(self.root):
            return folder[len(self.root):]
        return folder

    def folder_lines(self, folder: str) -> DataFrame:
        """Lines of the files directly in ``folder``; the prefix filter reaches the scan."""
        rel = self.relative(folder)
        rel = rel if (not rel or rel.endswith("/")) else rel + "/"
        lines = self.lines
        if rel:
            lines = lines.filter(F.col("path").startswith(rel))
        return lines.filter(folder_of(F.col("path")) == F.lit(rel))

    def read_folder(self, folder: str, columns, delimiter, header=False, options=None, keep_line_no=False) -> DataFrame:
        return records_from_lines(self.folder_lines(folder), columns, delimiter, header, options, keep_line_no)

    def read_folders(self, folders: Sequence[str], columns, delimiter, header=False, options=None) -> DataFrame:
        """Records of the files directly in ``folders``, in one scan."""
        names = sorted({self.relative(f) for f in folders}, key=lambda f: f.encode("utf-8"))
        wanted = rows_frame(self.lines.sparkSession, [(f,) for f in names], "_folder string")
        lines = self.lines
        if names:  # bounds that reach the scan
            lines = lines.filter(F.col("path").between(names[0], names[-1] + "\U0010ffff"))
        lines = lines.withColumn("_folder", folder_of(F.col("path"))).join(wanted, "_folder", "left_semi")
        return records_from_lines(lines, columns, delimiter, header, options)

    def read_files(self, files: DataFrame, columns, delimiter, header=False, options=None, keep_line_no=False) -> DataFrame:
        """Records of the files listed in ``files`` (a ``path`` column), each file once."""
        listed = files.select("path").distinct()
        lines = self.lines.join(listed, "path", "left_semi")
        return records_from_lines(lines, columns, delimiter, header, options, keep_line_no)


def _literal(path: str) -> str:
    """A path in which no character stands for a pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class FileTree:
    """A landing area on a file system.  Only the folders asked for are listed, never what lies below or beside them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root if root.endswith("/") else root + "/"

    def relative(self, folder: str) -> str:
        """A resolved folder as a path below the landing root."""
        return folder.removeprefix(self.root)

    def read_folder(self, folder: str, columns, delimiter, header=False, options=None, keep_line_no=False) -> DataFrame:
        if keep_line_no:
            raise ValueError("line numbers are only known for line tables")
        return self.read_folders([folder], columns, delimiter, header, options)

    def read_folders(self, folders: Sequence[str], columns, delimiter, header=False, options=None) -> DataFrame:
        """Records of the files directly in ``folders``, in one scan; a folder that doesn't exist gives none."""
        paths = []
        for folder in dict.fromkeys(folders):
            found = files_in(self.spark, self.root + self.relative(folder))
            if not found:
                log.warning("source folder %s has no files; it gives no records", folder)
            paths += found
        return self._read(paths, columns, delimiter, header, options)

    def read_files(self, files: DataFrame, columns, delimiter, header=False, options=None) -> DataFrame:
        """Records of the files listed in ``files`` (a ``path`` column below the root), each file once."""
        listed = files.select("path").distinct().orderBy("path").collect()  # names only, as in a folder's listing
        return self._read([self.root + r["path"] for r in listed], columns, delimiter, header, options)

    def _read(self, paths: list[str], columns, delimiter, header, options) -> DataFrame:
        if not paths:
            return self.spark.range(0).select(*[F.lit(None).cast("string").alias(c) for c in ("path", *columns)])
        return read_delimited_files(self.spark, [_literal(p) for p in paths], columns, delimiter, header, self.root, options)


def feed_lines(lines: DataFrame, suffix: str) -> DataFrame:
    """Lines of the files whose path ends in ``suffix`` (``.tsv``, ``.tsv.gz``, ``.csv``)."""
    return lines.filter(F.col("path").endswith(suffix))


def read_by_extension(lines: DataFrame, columns, options=None) -> DataFrame:
    """Records of every file, each read as its name says.

    ``.tsv`` and ``.tsv.gz`` are tab-separated without a header; ``.csv`` is
    comma-separated with a header.
    """
    tab = records_from_lines(
        lines.filter(F.col("path").endswith(".tsv") | F.col("path").endswith(".tsv.gz")), columns, "\t", False, options
    )
    csv = records_from_lines(lines.filter(F.col("path").endswith(".csv")), columns, ",", True, options)
    return tab.unionByName(csv)
