"""Connected components of links between rows, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widecell.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every row in ``links`` (``a``, ``b``).

    Each round, a row takes the smallest component of its neighbours and then
    that component's own, so distances halve.  Rounds write their labels to
    the shared folder and end when none changes.
    """
    both = stored(links.union(links.select("b", "a")).toDF("id", "other").distinct(), "links")
    labels = stored(
        both.groupBy("id").agg(F.min("other").alias("least")).select("id", F.least("id", "least").alias("component")), "labels"
    )
    while True:
        near = both.join(labels.toDF("other", "component"), "other").groupBy("id").agg(F.min("component").alias("near"))
        closer = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("next"))
        closer = stored(closer, "labels")
        jumps = labels.toDF("next", "further")
        following = stored(
            closer.join(jumps, "next").select("id", F.least("next", "further").alias("component"), F.col("component").alias("was")),
            "labels",
        )
        labels = following.select("id", "component")
        if following.where("component < was").isEmpty():
            return labels
