"""Placing cells in a table's layout: regions, file slots and the stored order.

A table's key space is cut into regions by sorted start keys; a region is
spread over a few file slots (buckets) by a content hash of the row key; and
inside a slot cells are stored by row key and qualifier ascending, timestamp
descending.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widecell.functions.columns import bucket_of, region_of
from widecell.functions.frames import rows_frame
from widecell.spec import files_to_buckets

SLOT = ("family", "region", "bucket")


def stored_order() -> tuple:
    """The order cells are stored in; the value breaks ties so positions are reproducible."""
    return (F.col("row_key").asc(), F.col("qualifier").asc(), F.col("ts").desc(), F.col("value").asc())


def assign_region(cells: DataFrame, start_keys: Sequence[str], key: str = "row_key") -> DataFrame:
    """Add ``region``: the last start key at or below the key, by UTF-8 bytes."""
    return cells.withColumn("region", region_of(F.col(key), start_keys))


def assign_bucket(cells: DataFrame, files_per_region, key: str = "row_key") -> DataFrame:
    """Add ``bucket``, spreading each region over capped file slots.

    ``files_per_region`` is one number for every family or a mapping from
    family to number (families not in it get one slot).
    """
    if isinstance(files_per_region, Mapping):
        expr = None
        for fam, files in files_per_region.items():
            b = bucket_of(F.col(key), files_to_buckets(files))
            cond = F.col("family") == F.lit(fam)
            expr = F.when(cond, b) if expr is None else expr.when(cond, b)
        bucket = F.lit(0) if expr is None else expr.otherwise(F.lit(0))
    else:
        bucket = bucket_of(F.col(key), files_to_buckets(files_per_region))
    return cells.withColumn("bucket", bucket.cast("int"))


def cluster_by_slot(cells: DataFrame, group: str | None = None, slots: int | None = None) -> DataFrame:
    """Shuffle cells so each file slot sits whole in one task, sorted in stored order.

    Rows are hash-partitioned by their slot (``family, region, bucket``, led
    by ``group`` when several loads are written together) and sorted by the
    slot, then the stored order.  A slot never spans tasks, so a writer
    partitioned by the slot columns produces one sorted file per slot.

    With ``slots`` (an upper bound on the number of slots) the shuffle gets
    that many partitions, capped by the session's parallelism, so writes of
    many small slots keep every core busy; at scale, where slots are large,
    this gives about one slot per task.  Without it adaptive execution sizes
    the partitions from the data.
    """
    cols = ([group] if group else []) + list(SLOT)
    if slots:
        spark = cells.sparkSession
        cap = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
        shuffled = cells.repartition(max(1, min(int(slots), cap)), *cols)
    else:
        shuffled = cells.repartition(*cols)
    return shuffled.sortWithinPartitions(*[F.col(c) for c in cols], *stored_order())


def cluster_by_range(cells: DataFrame, group: str | None = None) -> DataFrame:
    """Shuffle cells into ranges of slot and stored order, sorted within each task.

    A large slot is spread over several tasks, so a writer makes several files
    of it, each sorted and none overlapping another; small neighbouring slots
    share a task.  With ``group`` there can be very many small files, whose
    number counts more than their size, so all of the session's shuffle
    partitions write them.
    """
    order = [*([F.col(group)] if group else []), *map(F.col, SLOT), *stored_order()]
    spark = cells.sparkSession
    tasks = [max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)] if group else []
    return cells.repartitionByRange(*tasks, *order).sortWithinPartitions(*order)


def sort_in_place(cells: DataFrame, group: str | None = None) -> DataFrame:
    """Sort the cells that each task already holds by slot and stored order."""
    return cells.sortWithinPartitions(*([group] if group else []), *SLOT, *stored_order())


def number_within(df: DataFrame, group: Sequence[str], order: Sequence) -> DataFrame:
    """Add ``index``: each row's 0-based place within its ``group`` in ``order``.

    Rows are sorted globally by group and order with range partitioning,
    which splits even a very large group across tasks, and numbered once (a
    checkpoint to the folder the session names in ``spark.checkpoint.dir``,
    so every later use sees the same numbering even if a task runs again).
    A row's index is its place in its partition, counted from the group's
    first row there, plus the group's rows in earlier partitions; those
    offsets come from one row per (group, partition).
    """
    from widecell.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    group = list(group)
    tagged = (
        df.orderBy(*[F.col(c) for c in group], *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint()
    )
    pieces = tagged.groupBy(*group, "_part").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    index = F.col("_before") + F.col("_seq") - F.col("_first")
    return (
        tagged.join(offsets, [*group, "_part"])
        .withColumn("index", index.cast("long"))
        .drop("_part", "_seq", "_first", "_before")
    )


def sort_cells(cells: DataFrame) -> DataFrame:
    """Number each cell's place in its file slot (0-based) in stored order.

    The number is the cell's row index in the slot's file; no slot is
    gathered in one task to compute it (see :func:`number_within`).
    """
    return number_within(cells, SLOT, stored_order()).withColumnRenamed("index", "position")


def derive_start_keys(cells: DataFrame, regions: int, key: str = "row_key") -> list[str]:
    """Start keys giving regions equal numbers of distinct row keys, to within one.

    All distinct keys are ranked over range partitions, and only the key at
    each i/regions of the ranks is collected.  Region 0 starts at the empty key.
    """
    if regions < 1:
        raise ValueError("regions must be at least 1")
    keys = cells.select(F.col(key).alias("k")).filter(F.col("k") != "").distinct()
    ranked = number_within(keys, [], ["k"])
    n = ranked.count()
    if n < regions - 1:
        raise ValueError(f"{n} distinct keys cannot open {regions} regions")
    # A key of rank r starts region i if i * n / regions lies between r and r + 1.
    i = F.greatest(F.lit(1), F.ceil(F.col("index") * regions / n))
    starts = ranked.filter((i < regions) & (i * n < (F.col("index") + 1) * regions)).orderBy("k").select("k")
    return ["", *(r["k"] for r in starts.collect())]


def _running_key_counts(keys: DataFrame) -> DataFrame:
    """Per key of a region: cells of the region's smaller keys (``before``) and its 1-based rank.

    Keys are sorted by (region, row_key) over range partitions and numbered
    once (a checkpoint, so every use sees the same partitions); running sums
    inside each partition plus per-(region, partition) offsets give the
    region-wide figures without gathering a region in one task.
    """
    tagged = keys.orderBy("region", "row_key").withColumn("_part", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("region", "_part").orderBy("row_key")
    local = tagged.select(
        "region", "row_key", "load", "_part",
        F.coalesce(F.sum("n").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_local"),
        F.row_number().over(inside).alias("_lrank"),
    )
    earlier = Window.partitionBy("region").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("region", "_part")
        .agg(F.sum("n").alias("_n"), F.count(F.lit(1)).alias("_k"))
        .select(
            "region", "_part",
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"),
            F.coalesce(F.sum("_k").over(earlier), F.lit(0)).alias("_koff"),
        )
    )
    return local.join(offsets, ["region", "_part"]).select(
        "region", "row_key", "load",
        (F.col("_off") + F.col("_local")).alias("before"),
        (F.col("_koff") + F.col("_lrank")).alias("rank"),
    )


def start_keys_frame(spark, start_keys: Sequence[str]) -> DataFrame:
    return rows_frame(spark, [(i, k) for i, k in enumerate(start_keys)], "region int, start_key string")


def plan_region_splits(cells: DataFrame, start_keys: Sequence[str], limit: int) -> DataFrame:
    """Split overloaded regions until each is within ``limit`` cells or holds one key.

    Each round, a region with more than ``limit`` cells and at least two
    distinct keys gets a new start key: the smallest of its keys (other than
    its first) with at least half the region's cells before it, else its
    largest key.  Cells are counted per key once (a partial aggregation, so
    a hot key costs one row), and every round works on those counts.  Only
    the keys of overloaded regions are sorted, by a range-partitioned sort
    that splits a large region across tasks, and each split at least halves
    a region's load, so rounds are few and end by themselves.

    Returns ``(region, start_key, cells)`` for the final regions.
    """
    from widecell.session import checkpoint_root

    spark = cells.sparkSession
    checkpoint_root(spark)
    counts = cells.groupBy("row_key").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    keys = list(start_keys)
    while True:
        routed = counts.withColumn("region", region_of(F.col("row_key"), keys))
        stats = routed.groupBy("region").agg(F.sum("n").alias("load"), F.count(F.lit(1)).alias("nkeys"))
        over = stats.filter((F.col("load") > limit) & (F.col("nkeys") >= 2)).select("region", "load")
        ranked = _running_key_counts(routed.join(over, "region"))
        firsts = (
            ranked.filter((F.col("rank") > 1) & (F.col("before") * 2 >= F.col("load")))
            .groupBy("region")
            .agg(F.min("row_key").alias("split"))
        )
        largest = ranked.groupBy("region").agg(F.max("row_key").alias("largest"))
        splits = largest.join(firsts, "region", "left").select(F.coalesce("split", "largest").alias("split"))
        new = [r[0] for r in splits.collect()]
        if not new:
            per_region = stats.select("region", F.col("load").alias("cells"))
            break
        keys = [""] + sorted(set(keys[1:]) | set(new), key=lambda k: k.encode("utf-8"))
    bounds = start_keys_frame(spark, keys)
    return (
        bounds.join(per_region, "region", "left")
        .select("region", "start_key", F.coalesce("cells", F.lit(0)).cast("long").alias("cells"))
    )
