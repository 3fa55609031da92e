"""Date-partitioned Parquet stores of loaded rows.

Loaded bars and contracts are written partitioned by session date, so later
jobs that need a range of sessions read only those folders, and a refresh
rewrites only the sessions it touches (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION_COLUMN = "DATE"


def write_by_date(df: DataFrame, path: str, mode: str = "overwrite", gathered: bool = False) -> None:
    """Write ``df`` below ``path`` partitioned by DATE.

    A rebalance on DATE clusters each session's rows into few tasks, so a
    folder gets few files; adaptive execution splits a session too large for
    one task and merges small ones.  With ``mode='overwrite'`` only the
    sessions present in ``df`` are replaced.  ``gathered`` rows, such as those of
    daily files, lie by session already and are written without moving them.
    """
    (
        (df if gathered else df.hint("rebalance", PARTITION_COLUMN))
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def read_by_date(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a store written by ``write_by_date`` with ``columns`` in that order."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("date").alias(c) if c == PARTITION_COLUMN else F.col(c)
                       for c in columns])
