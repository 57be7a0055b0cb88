"""What changed between two states of a table, for bringing a copy of it up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widecell.operators.cells import COORDINATES


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cells to add, replace and remove to turn ``old`` into ``new``.

    Both are reads of a table: one ``value`` for each row key, family,
    qualifier and ``ts``.  Returns those coordinates with ``change`` (``added``,
    ``replaced`` or ``removed``), ``old_value`` and ``new_value``; cells that
    are the same in both give no row.
    """
    was = old.select(*COORDINATES, F.struct("value").alias("was"))
    now = new.select(*COORDINATES, F.struct("value").alias("now"))
    change = F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("replaced")
    return (
        was.join(now, list(COORDINATES), "full_outer")
        .where(~F.col("was").eqNullSafe(F.col("now")))
        .select(*COORDINATES, change.alias("change"), F.col("was.value").alias("old_value"), F.col("now.value").alias("new_value"))
    )


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """``old`` after ``changes``, as :func:`table_changes` returns them."""
    kept = old.join(changes.where("change != 'added'"), list(COORDINATES), "left_anti")
    return kept.unionByName(changes.where("change != 'removed'").select(*COORDINATES, F.col("new_value").alias("value")))
