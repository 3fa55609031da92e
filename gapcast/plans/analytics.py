"""Market-wide analytics jobs over the labelled panel and the open-interest totals.

Each job takes a ``SparkSession`` and the folder holding the landed tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcast.operators import gap_stats
from gapcast.operators.features import feature_table
from gapcast.operators.futures import with_forward
from gapcast.operators.open_interest import (
    market_pcr,
    max_oi_strikes,
    max_pain,
    oi_day_change,
    open_interest_by_expiry,
    open_interest_totals,
    option_chain,
)
from gapcast.plans.features import feature_panel
from gapcast.plans.inputs import derivative_rows, equity_rows


def gap_label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, how often the next session opened up, down or flat."""
    return gap_stats.label_distribution(feature_panel(spark, folder))


def gap_stats_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, the mean, spread and range of its overnight gaps in percent."""
    return gap_stats.gap_stats(feature_panel(spark, folder))


def monthly_gap_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts and mean gap per calendar month, all three labels per month."""
    return gap_stats.monthly_summary(feature_panel(spark, folder))


def weekday_gap_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Label shares per weekday of the session."""
    return gap_stats.weekday_profile(feature_panel(spark, folder)).select(
        "weekday", "GAP_LABEL", "rows", "share"
    )


def pcr_regime_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """How next-session gaps split by put/call-ratio regime."""
    return gap_stats.pcr_regime_outcomes(feature_panel(spark, folder))


def gap_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, the longest run of sessions with the same gap label."""
    return gap_stats.gap_streaks(feature_panel(spark, folder))


def top_gap_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per session date, the ten largest overnight gaps in either direction."""
    return gap_stats.top_gap_sessions(feature_panel(spark, folder))


def gap_span_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Label mix by the number of calendar days the overnight gap spans."""
    panel = feature_table(equity_rows(spark, folder), derivative_rows(spark, folder), keep=("NEXT_DATE",))
    return gap_stats.gap_span_profile(panel)


def pcr_gap_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, Pearson and Spearman correlation of the put/call ratio with the next gap."""
    return gap_stats.pcr_gap_correlation(feature_panel(spark, folder))


def label_threshold_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Label mix of the market-wide panel for flat bands of 0.1 to 1.0 percent."""
    return gap_stats.threshold_sensitivity(feature_panel(spark, folder))


def market_pcr_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Market-wide put/call ratio per session over all optioned symbols."""
    return market_pcr(open_interest_totals(derivative_rows(spark, folder)))


def oi_by_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Call and put open interest and put/call ratio per symbol, session and expiry."""
    return open_interest_by_expiry(derivative_rows(spark, folder)).select(
        "SYMBOL", "DATE", "EXPIRY", "CALL_OI", "PUT_OI", "PCR"
    )


def option_chain_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, session, expiry and strike: call and put open interest side by side."""
    return option_chain(derivative_rows(spark, folder))


def max_oi_strikes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, session and side, the strike carrying the most open interest."""
    return max_oi_strikes(derivative_rows(spark, folder))


def max_pain_strikes(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, session and expiry, the strike at which option holders would be paid
    least, and how far the futures price is from it."""
    contracts = derivative_rows(spark, folder)
    distance = (F.col("forward") - F.col("max_pain")) / F.col("max_pain") * 100
    return with_forward(max_pain(option_chain(contracts)), contracts).withColumn("distance_pct", distance)


def oi_day_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day change of call and put open interest and its direction."""
    return oi_day_change(open_interest_totals(derivative_rows(spark, folder)))


def futures_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock and session, the nearest stock future's settlement against the equity close.

    Both sides are reduced to one row per (SYMBOL, DATE) by an aggregate before
    they meet, so the join is one-to-one and never multiplies a hot symbol.
    """
    fut = (
        derivative_rows(spark, folder)
        .where((F.col("INSTRUMENT") == "FUTSTK") & (F.col("SETTLE_PR") > 0))
        .withColumn("EXPIRY", F.try_to_date(F.col("EXPIRY_DT"), "dd-MMM-yyyy"))
        .where(F.col("EXPIRY") >= F.col("DATE"))
        .groupBy("SYMBOL", "DATE")
        .agg(F.min(F.struct("EXPIRY", (-F.col("SETTLE_PR")).alias("neg"))).alias("near"))
        .select("SYMBOL", "DATE", F.col("near.EXPIRY").alias("EXPIRY"),
                (-F.col("near.neg") + F.lit(0.0)).alias("SETTLE_PR"))
    )
    bars = (
        equity_rows(spark, folder)
        .where((F.col("SERIES") == "EQ") & (F.col("CLOSE") > 0))
        .groupBy("SYMBOL", "DATE")
        .agg(F.max("CLOSE").alias("CLOSE"))
    )
    basis = F.col("SETTLE_PR") - F.col("CLOSE")
    return bars.join(fut, ["SYMBOL", "DATE"], "inner").select(
        "SYMBOL", "DATE", "CLOSE", "EXPIRY",
        F.datediff("EXPIRY", "DATE").cast("int").alias("days"),
        "SETTLE_PR",
        basis.alias("basis"),
        (basis / F.col("CLOSE") * 100).alias("basis_pct"),
    )
