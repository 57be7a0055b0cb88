"""Small file-system steps on the driver: listing one folder, and removing files this process made.

They go through Hadoop's file-system interface, so they work wherever Spark
reads.  Only names are handled here; data never is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

# Folders that this process has written; nothing outside them is ever removed.
_made: set[str] = set()


def _open(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    system, where = _open(spark, path)
    return system.exists(where)


def files_in(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the data files directly in ``folder``, without looking into its subfolders.

    Empty for a folder that does not exist.  Hidden files and markers, whose
    names start with ``_`` or ``.``, are left out, as Spark's readers do.
    """
    system, where = _open(spark, folder)
    if not system.exists(where):
        return []
    files = [s.getPath() for s in system.listStatus(where) if s.isFile()]
    return sorted(f.toString() for f in files if f.getName()[0] not in "_.")


def made_here(spark: SparkSession, path: str) -> str:
    """Note that this process is about to create the folder ``path``; one that exists already is not noted."""
    if not exists(spark, path):
        _made.add(_full(spark, path))
    return path


def _full(spark: SparkSession, path: str) -> str:
    system, where = _open(spark, path)
    return system.makeQualified(where).toString()


def remove_own_files(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Remove those of ``paths`` that lie in folders this process made; returns the others."""
    left = []
    for path in paths:
        whole = _full(spark, path)
        if any(whole.startswith(folder + "/") for folder in _made):
            system, where = _open(spark, path)
            system.delete(where, False)
        else:
            left.append(path)
    return left
