"""Loading landed file rows into typed, date-partitioned stores.

Rows of current deliveries become typed bars or contract rows stored by
session date; every other row (interrupted downloads, superseded deliveries)
goes to a quarantine store with the reason it was set aside.  Both stores
live below the checkpoint root, so they survive the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcast.functions.columns import parse_day_month_year
from gapcast.operators.bars import with_vwap
from gapcast.session import work_dir
from gapcast.sources.deliveries import current_file_rows, quarantined_rows
from gapcast.sources.store import read_by_date, write_by_date
from gapcast.sources.tables import DERIVATIVES, EQUITY, read_table

BAR_COLUMNS = [
    "DATE", "SYMBOL", "SERIES", "OPEN", "HIGH", "LOW", "CLOSE", "TOTTRDQTY", "TOTTRDVAL",
    "VWAP", "file_name", "landed_at",
]

CONTRACT_COLUMNS = [
    "DATE", "INSTRUMENT", "SYMBOL", "EXPIRY", "STRIKE_PR", "OPTION_TYP", "CONTRACTS",
    "SETTLE_PR", "OPEN_INT", "CHG_IN_OI", "file_name", "landed_at",
]


def typed_bars(raw: DataFrame) -> DataFrame:
    """Current equity rows as typed bars with VWAP; NaN is NULL."""
    return with_vwap(current_file_rows(raw)).select(*BAR_COLUMNS)


def typed_contracts(raw: DataFrame) -> DataFrame:
    """Current derivatives rows with EXPIRY parsed; codes kept as written."""
    rows = current_file_rows(raw).withColumn("EXPIRY", parse_day_month_year("EXPIRY_DT"))
    return rows.select(*CONTRACT_COLUMNS)


def load_table(
    spark: SparkSession,
    raw: DataFrame,
    typed: DataFrame,
    columns: list[str],
    out: str,
) -> DataFrame:
    """Write ``typed`` to ``out/rows`` by DATE and the set-aside rows to ``out/quarantine``;
    return the stored rows read back."""
    write_by_date(typed, f"{out}/rows")
    quarantined_rows(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    return read_by_date(spark, f"{out}/rows", columns)


def equity_bar_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load current equity rows as dated bars with VWAP, quarantining the rest."""
    raw = read_table(spark, folder, EQUITY)
    out = out or work_dir(spark, "equity_bars")
    return load_table(spark, raw, typed_bars(raw), BAR_COLUMNS, out)


def derivative_contract_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load current derivatives rows as dated contract rows, quarantining the rest."""
    raw = read_table(spark, folder, DERIVATIVES)
    out = out or work_dir(spark, "contracts")
    return load_table(spark, raw, typed_contracts(raw), CONTRACT_COLUMNS, out)


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Rows set aside by a load written to ``out``, with their reason."""
    return spark.read.parquet(f"{out}/quarantine")


def quarantine_summary(raw: DataFrame, segment: str) -> DataFrame:
    """One row per set-aside delivery of ``raw``: its reason and how many rows it holds."""
    return (
        quarantined_rows(raw)
        .groupBy("file_name", "landed_at", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(segment).alias("segment"), "file_name", "landed_at", "reason", "rows")
    )


def load_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """What the bar and contract loads set aside: per segment and delivery, why and how many rows.

    The equity and derivatives rows have different columns, so the report
    counts them per delivery instead of listing them; the rows themselves are
    in each load's ``quarantine`` store.
    """
    return quarantine_summary(read_table(spark, folder, EQUITY), EQUITY).unionByName(
        quarantine_summary(read_table(spark, folder, DERIVATIVES), DERIVATIVES)
    )


