"""Named tables of a data folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcast.session import path_exists

EQUITY = "eq_bhav"
DERIVATIVES = "fo_bhav"
LANDING = "landing_files"
OVERSEAS_QUOTES = "overseas_quotes"
SIGNALS = "signals"
WATCHLISTS = "watchlists"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; filters and projections reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return path_exists(spark, f"{folder.rstrip('/')}/{name}.parquet")


def rows_version(df: DataFrame) -> tuple[int, int]:
    """Row count and checksum of ``df``: other rows give another version."""
    checksum = F.sum(F.pmod(F.xxhash64(*df.columns), F.lit(1 << 31)))
    return tuple(df.agg(F.count(F.lit(1)), F.coalesce(checksum, F.lit(0))).first())


def market_version(spark: SparkSession, folder: str) -> tuple:
    """Version of the landed deliveries and the watchlists of a folder."""
    landed = [read_table(spark, folder, t).select("file_name", "landed_at") for t in (EQUITY, DERIVATIVES)]
    return tuple(rows_version(df) for df in (*landed, read_table(spark, folder, WATCHLISTS)))
