"""Equity bars: volume-weighted price and the next bar's open.

The next bar of a symbol is found with a window partitioned by symbol.  One
symbol holds at most a few bars per session, so a partition grows with the
length of the history, not with the size of the market.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapcast.functions.columns import gap_label, gap_pct, vwap

# Bar columns after DATE and SERIES that make the order of two bars of one
# symbol and day deterministic.
TIE_BREAK = ["OPEN", "HIGH", "LOW", "CLOSE", "TOTTRDQTY", "TOTTRDVAL", "LAST", "PREVCLOSE",
             "TOTALTRADES", "ISIN", "TIMESTAMP", "file_name", "landed_at"]


def bar_order(df: DataFrame) -> list[Column]:
    """Order of a symbol's bars: DATE, SERIES (nulls first), then the other columns."""
    rest = [F.col(c).asc_nulls_first() for c in TIE_BREAK if c in df.columns]
    return [F.col("DATE").asc(), F.col("SERIES").asc_nulls_first(), *rest]


def with_vwap(rows: DataFrame) -> DataFrame:
    return rows.withColumn("VWAP", vwap("TOTTRDVAL", "TOTTRDQTY"))


def with_next_open(bars: DataFrame, next_date: bool = False) -> DataFrame:
    """Add NEXT_OPEN, the OPEN of the symbol's next bar however many days later.

    With ``next_date`` the DATE of that bar is added as ``NEXT_DATE``.
    """
    w = Window.partitionBy("SYMBOL").orderBy(*bar_order(bars))
    out = bars.withColumn("NEXT_OPEN", F.lead("OPEN").over(w))
    if next_date:
        out = out.withColumn("NEXT_DATE", F.lead("DATE").over(w))
    return out


def with_gap(bars: DataFrame) -> DataFrame:
    """Add GAP (points), GAP_PCT (rounded percent) and GAP_LABEL from NEXT_OPEN."""
    return (
        bars.withColumn("GAP", F.col("NEXT_OPEN") - F.col("CLOSE"))
        .withColumn("GAP_PCT", gap_pct("GAP", "CLOSE"))
        .withColumn("GAP_LABEL", gap_label("GAP_PCT"))
    )


def labelled_bars(rows: DataFrame, next_date: bool = False) -> DataFrame:
    """Every bar with VWAP, NEXT_OPEN, GAP, GAP_PCT and GAP_LABEL, nothing dropped."""
    return with_gap(with_next_open(with_vwap(rows), next_date=next_date))
