"""Session helpers shared by jobs: work folders, bounded broadcasts, small lookups."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every executor.
# Deliveries (one row per daily file) and watchlists stay far below this;
# anything larger goes through a shuffle join instead.
BROADCAST_ROW_LIMIT = 200_000

# Largest symbol list turned into an IN filter pushed down to the scan.
PUSHDOWN_LIST_LIMIT = 5_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that persist stores, models or lineage cuts write below it, so the
    data survives the loss of any executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example with SparkContext.setCheckpointDir)"
            )
        # A single-machine session has no shared storage to name; its own
        # temporary folder is the only place every task can reach.
        root = tempfile.mkdtemp(prefix="gapcast-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/gapcast/{name}/{uuid.uuid4().hex}"


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``limit`` rows.

    The row count is checked with one small job; a side above the limit is
    returned unchanged so that the planner picks a shuffle join.  Nothing is
    cached: files that land later must be seen by the next read.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target))


def small_values(df: DataFrame, column: str, limit: int) -> list | None:
    """Distinct values of ``column`` when there are at most ``limit`` of them, else None."""
    rows = df.select(column).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return [r[0] for r in rows]
