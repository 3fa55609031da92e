"""The labelled feature table and the newest session's scoring rows.

Plan of ``feature_table``: the equity rows get VWAP and the next bar's open from
a window over each symbol (before anything is dropped, so a dropped bar still
lends its open to the bar before it); the option rows are folded into call and
put totals by one partially-aggregated ``groupBy``; the two meet in one
equi-join on (SYMBOL, DATE) and bars with any missing value are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcast.operators.bars import labelled_bars, with_vwap
from gapcast.operators.open_interest import open_interest_totals
from gapcast.session import bounded_broadcast

FEATURE_COLUMNS = [
    "SYMBOL", "DATE", "OPEN", "HIGH", "LOW", "CLOSE", "VWAP", "TOTTRDQTY",
    "NEXT_OPEN", "GAP", "GAP_PCT", "GAP_LABEL", "CALL_OI", "PUT_OI", "PCR",
]

# The nine model inputs, in the order the model sees them.
MODEL_FEATURES = ["OPEN", "HIGH", "LOW", "CLOSE", "VWAP", "TOTTRDQTY", "CALL_OI", "PUT_OI", "PCR"]

LATEST_COLUMNS = ["SYMBOL", "DATE", *MODEL_FEATURES]


def all_present(columns: list[str]):
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def feature_table(bars: DataFrame, contracts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per bar with all 15 feature-table values present.

    ``bars`` are current equity file rows, ``contracts`` current derivatives
    file rows, both dated.  A bar without options on its day, without a next
    bar, or with a missing or non-finite value is left out; repeated bars stay.
    ``keep`` names extra columns to carry along (``NEXT_DATE``, the date of the
    bar that supplied the next open, is available on request).
    """
    return feature_table_from_totals(bars, open_interest_totals(contracts), keep)


def feature_table_from_totals(bars: DataFrame, oi: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``feature_table`` with the open-interest totals given per (SYMBOL, DATE)."""
    labelled = labelled_bars(bars, next_date="NEXT_DATE" in keep)
    labelled = labelled.select(
        "SYMBOL", "DATE", "OPEN", "HIGH", "LOW", "CLOSE", "VWAP", "TOTTRDQTY",
        "NEXT_OPEN", "GAP", "GAP_PCT", "GAP_LABEL", *keep,
    ).where(all_present(["SYMBOL", "DATE", "OPEN", "HIGH", "LOW", "CLOSE", "VWAP",
                         "TOTTRDQTY", "NEXT_OPEN", "GAP", "GAP_PCT"]))
    return with_open_interest(labelled, oi, keep)


def with_open_interest(labelled: DataFrame, oi: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Inner equi-join of labelled bars with per-(SYMBOL, DATE) open-interest totals.

    The totals grow with the market, so no broadcast is forced; the planner
    (and adaptive execution at run time) picks the strategy.
    """
    return labelled.join(oi, ["SYMBOL", "DATE"], "inner").select(*FEATURE_COLUMNS, *keep)


def latest_session_features(
    bars: DataFrame, contracts: DataFrame, group: list[str] | None = None
) -> DataFrame:
    """Bars of the newest session with the nine model features present.

    The newest session is the largest DATE among ``bars``, or among each
    ``group`` of them (e.g. one watchlist's symbols); no next open is needed,
    so these rows can be scored before the next session opens.
    """
    group = list(group or [])
    newest = bars.groupBy(*group).agg(F.max("DATE").alias("DATE"))
    # One row, or one per group: a small, size-checked side.
    newest = F.broadcast(newest) if not group else bounded_broadcast(newest)
    day = bars.join(newest, [*group, "DATE"], "left_semi")
    day_contracts = contracts.join(newest.select("DATE").distinct(), "DATE", "left_semi")
    oi = open_interest_totals(day_contracts)
    return (
        with_vwap(day)
        .join(oi, ["SYMBOL", "DATE"], "inner")
        .where(all_present(MODEL_FEATURES))
        .select(*group, *LATEST_COLUMNS)
    )
