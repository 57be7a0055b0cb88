"""Session settings and shared working folders.

Jobs that write intermediate or staged data put it below the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage on a
cluster.  Only a local-mode session without that setting gets a new private
folder, and it is then recorded as the session's checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def builder(app: str = "widecell", master: str | None = None, shuffle_partitions: int | None = None):
    """A session builder with the settings these jobs rely on.

    Adaptive execution re-plans joins and coalesces or splits skewed shuffle
    partitions at run time; the time zone is UTC so clocks and date folders
    mean the same on every machine.
    """
    b = (
        SparkSession.builder.appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.parquet.compression.codec", "snappy")
        .config("spark.ui.enabled", "false")
    )
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new folder of its own;
    any other session must name one, since executors on other machines cannot
    see a machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="widecell-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path below the checkpoint root, unique to this call."""
    root = checkpoint_root(spark)
    path = f"{root}/widecell/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path and not path.startswith("file:"):
        os.makedirs(os.path.dirname(path), exist_ok=True)
    return path
