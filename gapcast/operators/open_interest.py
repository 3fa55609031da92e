"""Open-interest aggregates of option contracts.

Derivatives rows are the largest table and a few index symbols hold a large
share of them.  Every aggregate here is a plain ``groupBy`` so Spark combines
rows map-side before the shuffle: a hot symbol contributes one partial row per
task, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapcast.functions.columns import parse_day_month_year, put_call_ratio

OPTION_INSTRUMENTS = ("OPTIDX", "OPTSTK")
FUTURE_INSTRUMENTS = ("FUTIDX", "FUTSTK")
KNOWN_INSTRUMENTS = ("FUTIDX", "FUTSTK", "OPTIDX", "OPTSTK")
CALL = "CE"
PUT = "PE"


def option_rows(contracts: DataFrame) -> DataFrame:
    """Option rows with a call or put code exactly as the exchange writes it."""
    return contracts.where(
        F.col("INSTRUMENT").isin(*OPTION_INSTRUMENTS) & F.col("OPTION_TYP").isin(CALL, PUT)
    )


def with_expiry(contracts: DataFrame) -> DataFrame:
    return contracts.withColumn("EXPIRY", parse_day_month_year("EXPIRY_DT"))


def _side_sum(side: str):
    return F.coalesce(
        F.sum(F.when(F.col("OPTION_TYP") == side, F.col("OPEN_INT"))), F.lit(0)
    ).cast("bigint")


def open_interest_totals(contracts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """CALL_OI, PUT_OI and PCR per key (default SYMBOL, DATE), from one aggregate."""
    keys = keys or ["SYMBOL", "DATE"]
    return (
        option_rows(contracts)
        .groupBy(*keys)
        .agg(_side_sum(CALL).alias("CALL_OI"), _side_sum(PUT).alias("PUT_OI"))
        .withColumn("PCR", put_call_ratio("PUT_OI", "CALL_OI"))
    )


def open_interest_by_expiry(contracts: DataFrame) -> DataFrame:
    return open_interest_totals(with_expiry(contracts), ["SYMBOL", "DATE", "EXPIRY"])


def option_chain(contracts: DataFrame) -> DataFrame:
    """Calls and puts of one symbol, session, expiry and strike side by side."""
    is_call = F.col("OPTION_TYP") == CALL
    is_put = F.col("OPTION_TYP") == PUT
    return (
        with_expiry(option_rows(contracts))
        .groupBy("SYMBOL", "DATE", "EXPIRY", "STRIKE_PR")
        .agg(
            F.sum(F.when(is_call, F.col("OPEN_INT"))).cast("bigint").alias("call_oi"),
            F.sum(F.when(is_put, F.col("OPEN_INT"))).cast("bigint").alias("put_oi"),
            F.max(F.when(is_call, F.col("SETTLE_PR"))).alias("call_settle"),
            F.max(F.when(is_put, F.col("SETTLE_PR"))).alias("put_settle"),
        )
    )


def max_oi_strikes(contracts: DataFrame) -> DataFrame:
    """Per symbol, session and side, the strike with the most open interest.

    Strike totals are aggregated first; the pick is a second aggregate over
    ``max_by`` of a (sum, -strike) struct, so no window ever holds a hot
    symbol's strikes in one task.
    """
    by_strike = (
        option_rows(contracts)
        .groupBy("SYMBOL", "DATE", F.col("OPTION_TYP").alias("side"), "STRIKE_PR")
        .agg(F.sum("OPEN_INT").alias("oi"))
    )
    best = F.max(
        F.struct(F.col("oi").alias("oi"), (-F.col("STRIKE_PR")).alias("neg"))
    )
    return (
        by_strike.groupBy("SYMBOL", "DATE", "side")
        .agg(best.alias("best"), F.sum("oi").alias("total_oi"))
        .select(
            "SYMBOL",
            "DATE",
            "side",
            (-F.col("best.neg") + F.lit(0.0)).alias("strike"),
            F.col("best.oi").cast("bigint").alias("max_oi"),
            F.coalesce(F.col("total_oi"), F.lit(0)).cast("bigint").alias("total_oi"),
        )
    )


def max_pain(chain: DataFrame) -> DataFrame:
    """Per symbol, session and expiry, the strike at which option holders are paid least.

    ``chain`` holds rows of ``option_chain``.  A price of S pays every call below it and
    every put above it, so running sums over the strikes give all payouts in one pass.
    They are exact decimals: strikes count to four places.  Ties go to the lowest strike;
    groups without any open interest have no row.
    """
    keys = ["SYMBOL", "DATE", "EXPIRY"]
    price = F.col("STRIKE_PR").cast("decimal(18,4)")
    calls, puts = (F.coalesce(F.col(c), F.lit(0)) for c in ("call_oi", "put_oi"))
    # A window holds one row per listed strike of one expiry.
    strikes = Window.partitionBy(*keys).orderBy("STRIKE_PR")
    up_to, onwards = (
        strikes.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        strikes.rowsBetween(Window.currentRow, Window.unboundedFollowing),
    )
    total = lambda value, rows: F.sum(value.cast("decimal(38,4)")).over(rows)
    rows = chain.where(F.col("STRIKE_PR") > 0).select(
        *keys, "STRIKE_PR", price.alias("price"), calls.alias("calls"), puts.alias("puts")
    )
    call_value, put_value = (F.col(c) * F.col("price") for c in ("calls", "puts"))
    summed = rows.select(
        *keys, "STRIKE_PR", "price", "calls", "puts",
        F.sum("calls").over(up_to).alias("calls_below"), total(call_value, up_to).alias("call_value"),
        F.sum("puts").over(onwards).alias("puts_above"), total(put_value, onwards).alias("put_value"),
    )
    payout = (F.col("calls_below") - F.col("puts_above")) * F.col("price") - F.col("call_value") + F.col("put_value")
    return (
        summed.select(*keys, "STRIKE_PR", payout.alias("payout"), ((F.col("calls") != 0) | (F.col("puts") != 0)).alias("held"))
        .groupBy(*keys)
        .agg(F.min(F.struct(F.round("payout", 2), "STRIKE_PR", "payout")).alias("least"), F.bool_or("held").alias("held"))
        .where("held")
        .select(*keys, F.col("least.STRIKE_PR").alias("max_pain"), F.col("least.payout").cast("double").alias("payout"))
    )


def oi_day_change(summary: DataFrame) -> DataFrame:
    """Change of call and put open interest against the symbol's previous session."""
    w = Window.partitionBy("SYMBOL").orderBy("DATE")
    call_change = F.col("CALL_OI") - F.lag("CALL_OI").over(w)
    put_change = F.col("PUT_OI") - F.lag("PUT_OI").over(w)
    out = summary.select(
        "SYMBOL",
        "DATE",
        F.lag("DATE").over(w).alias("prev_date"),
        call_change.cast("bigint").alias("call_change"),
        put_change.cast("bigint").alias("put_change"),
        (F.col("PCR") - F.lag("PCR").over(w)).alias("pcr_change"),
    )
    return out.withColumn(
        "oi_direction", F.signum(F.col("call_change") + F.col("put_change")).cast("int")
    )


def market_pcr(summary: DataFrame) -> DataFrame:
    """Market-wide totals and put/call ratio per session."""
    return (
        summary.groupBy("DATE")
        .agg(
            F.count(F.lit(1)).alias("symbols"),
            F.sum("CALL_OI").cast("bigint").alias("call_oi"),
            F.sum("PUT_OI").cast("bigint").alias("put_oi"),
        )
        .withColumn("market_pcr", put_call_ratio("put_oi", "call_oi"))
    )
