"""Which landed rows count: the current delivery of every daily file.

A daily file (``cmDDMONYYYYbhav.csv`` or ``foDDMONYYYYbhav.csv``) may land more
than once; the delivery with the latest ``landed_at`` replaces the earlier ones.
Rows of interrupted downloads carry another suffix (``.csv.part``) and never
count.  Repeats inside one delivery are real rows of the file and are kept.

The set of deliveries has one row per (file, landing), so it grows with the
calendar, not with the market; it is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcast.functions.columns import file_date, nan_to_null
from gapcast.session import bounded_broadcast

CSV_SUFFIX = ".csv"

# Why a landed row is not loaded.
REASON_NO_DELIVERY = "no file name or landing time"
REASON_NOT_CSV = "not a .csv file"
REASON_SUPERSEDED = "superseded delivery"


def is_csv_file(name: str = "file_name"):
    return F.col(name).endswith(CSV_SUFFIX)


def latest_deliveries(raw: DataFrame) -> DataFrame:
    """One row per ``.csv`` file name with the ``landed_at`` of its current delivery."""
    return (
        raw.where(is_csv_file())
        .groupBy("file_name")
        .agg(F.max("landed_at").alias("landed_at"))
    )


def current_file_rows(raw: DataFrame, rows: DataFrame | None = None, clean: bool = True) -> DataFrame:
    """Rows of current deliveries of ``.csv`` files, with ``DATE`` from the file name.

    The current delivery of each file is decided on all of ``raw``; ``rows``
    (default ``raw``) may be a filtered view of it, e.g. one watchlist's
    symbols, whose filter then reaches the scan.  With ``clean`` double columns
    have NaN turned into NULL so that every later test of missing values sees
    one kind of missing.
    """
    latest = bounded_broadcast(latest_deliveries(raw))
    rows = raw if rows is None else rows
    rows = rows.where(is_csv_file()).join(latest, ["file_name", "landed_at"], "left_semi")
    return with_file_date(clean_doubles(rows) if clean else rows)


def all_csv_rows(raw: DataFrame) -> DataFrame:
    """Rows of every delivery of ``.csv`` files, dated by file name."""
    return with_file_date(clean_doubles(raw.where(is_csv_file())))


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Rows that belong to no current file, with the reason they were set aside.

    Together with ``current_file_rows`` this covers every landed row once.
    """
    latest = bounded_broadcast(latest_deliveries(raw).withColumnRenamed("landed_at", "_latest"))
    return (
        raw.join(latest, "file_name", "left")
        .withColumn(
            "reason",
            F.when(F.col("file_name").isNull() | F.col("landed_at").isNull(),
                   F.lit(REASON_NO_DELIVERY))
            .when(~is_csv_file(), F.lit(REASON_NOT_CSV))
            .when(F.col("landed_at") < F.col("_latest"), F.lit(REASON_SUPERSEDED)),
        )
        .where(F.col("reason").isNotNull())
        .drop("_latest")
    )


def deliveries(raw: DataFrame) -> DataFrame:
    """One row per delivery (file_name, landed_at) of any file name, with its row count."""
    return raw.groupBy("file_name", "landed_at").agg(F.count(F.lit(1)).alias("rows"))


def with_file_date(df: DataFrame) -> DataFrame:
    return df.withColumn("DATE", file_date("file_name"))


def clean_doubles(df: DataFrame) -> DataFrame:
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() == "double"}
    return df.select(
        *[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in df.columns]
    )
