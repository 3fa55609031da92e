"""Approximate sizing and coverage reports over the landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcast.operators.open_interest import KNOWN_INSTRUMENTS, open_interest_totals
from gapcast.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from gapcast.plans.features import feature_panel
from gapcast.plans.inputs import derivative_rows, equity_rows

GAP_PCT_PROBS = (0.05, 0.25, 0.5, 0.75, 0.95)
OPEN_INTEREST_PROBS = (0.5, 0.9, 0.99)
PCR_PROBS = (0.1, 0.5, 0.9)

# A symbol is reported as heavy from this share of all derivatives rows.  It
# lies midway between the share that must be reported (1 %) and the share that
# must not (0.5 %), so both hold with exact per-symbol counts.
HEAVY_SHARE = 0.0075

CONTRACT_COLUMNS = ["INSTRUMENT", "SYMBOL", "EXPIRY_DT", "STRIKE_PR", "OPTION_TYP"]


def approx_gap_pct_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate per-symbol quantiles of GAP_PCT over the market-wide panel."""
    return approx_quantiles(feature_panel(spark, folder), ["SYMBOL"], "GAP_PCT", GAP_PCT_PROBS,
                            count_name="rows")


def approx_distinct_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: derivatives file rows and an estimate of the distinct contracts."""
    return (
        derivative_rows(spark, folder)
        .groupBy("DATE")
        .agg(F.count(F.lit(1)).alias("rows"), approx_distinct(CONTRACT_COLUMNS).alias("contracts"))
        .withColumn("contracts", F.least("contracts", "rows"))
    )


def approx_heavy_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols holding a large share of all derivatives file rows, with that share."""
    return heavy_hitters(derivative_rows(spark, folder), "SYMBOL", HEAVY_SHARE)


def approx_open_interest_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of per-contract open interest per instrument type and session."""
    rows = derivative_rows(spark, folder).where(F.col("INSTRUMENT").isin(*KNOWN_INSTRUMENTS))
    return approx_quantiles(rows, ["INSTRUMENT", "DATE"], "OPEN_INT", OPEN_INTEREST_PROBS)


def approx_market_pcr_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: the number of optioned symbols and approximate PCR percentiles."""
    summary = open_interest_totals(derivative_rows(spark, folder))
    long = approx_quantiles(summary, ["DATE"], "PCR", PCR_PROBS, count_name="symbols")
    return long.groupBy("DATE").agg(
        F.first("symbols").alias("symbols"),
        F.max(F.when(F.col("p") == 0.1, F.col("value"))).alias("pcr_p10"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("pcr_median"),
        F.max(F.when(F.col("p") == 0.9, F.col("value"))).alias("pcr_p90"),
    )


def approx_monthly_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: exact equity rows and sessions, estimated distinct symbols."""
    return (
        equity_rows(spark, folder)
        .withColumn("month", F.trunc("DATE", "month"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("DATE").alias("sessions"),
            approx_distinct(["SYMBOL"]).alias("symbols"),
        )
        .withColumn("symbols", F.least(F.greatest("symbols", F.lit(1)), "rows"))
    )
