"""Restricting rows to a watchlist of exact symbol texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcast.session import PUSHDOWN_LIST_LIMIT, bounded_broadcast, small_values

CORE_LIST = "core"


def watchlist_symbols(watchlists: DataFrame, list_name: str = CORE_LIST) -> DataFrame:
    """Distinct SYMBOL texts of one named list, exactly as written."""
    return watchlists.where(F.col("list_name") == list_name).select("SYMBOL").distinct()


def symbol_filter(symbols: DataFrame, column: str = "SYMBOL") -> Callable[[DataFrame], DataFrame]:
    """A function that keeps rows whose ``column`` equals one of ``symbols.SYMBOL`` (case and spaces count).

    A short list becomes an IN predicate that is pushed down to the Parquet
    scan; a long one is applied as a semi join.
    """
    values = small_values(symbols, "SYMBOL", PUSHDOWN_LIST_LIMIT)
    if values is not None:
        values = [v for v in values if v is not None]
        return lambda df: df.where(F.col(column).isin(values)) if values else df.limit(0)
    keys = symbols.select(F.col("SYMBOL").alias(column)).where(F.col(column).isNotNull())
    return lambda df: df.join(bounded_broadcast(keys), column, "left_semi")


def restrict_symbols(df: DataFrame, symbols: DataFrame, column: str = "SYMBOL") -> DataFrame:
    """The rows of ``df`` that ``symbol_filter`` keeps."""
    return symbol_filter(symbols, column)(df)
