"""Current file rows of a data folder, shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcast.operators.symbols import restrict_symbols, watchlist_symbols
from gapcast.session import bounded_broadcast
from gapcast.sources.deliveries import current_file_rows
from gapcast.sources.tables import DERIVATIVES, EQUITY, WATCHLISTS, read_table


def equity_rows(spark: SparkSession, folder: str) -> DataFrame:
    return current_file_rows(read_table(spark, folder, EQUITY))


def derivative_rows(spark: SparkSession, folder: str) -> DataFrame:
    return current_file_rows(read_table(spark, folder, DERIVATIVES))


def core_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return watchlist_symbols(read_table(spark, folder, WATCHLISTS))


def watchlisted_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Current equity and derivatives rows of the core watchlist's symbols."""
    symbols = core_symbols(spark, folder)
    eq = read_table(spark, folder, EQUITY)
    fo = read_table(spark, folder, DERIVATIVES)
    return (
        current_file_rows(eq, restrict_symbols(eq, symbols)),
        current_file_rows(fo, restrict_symbols(fo, symbols)),
    )


def watchlist_members(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (list_name, SYMBOL) pairs of every named watchlist, texts as written."""
    return (
        read_table(spark, folder, WATCHLISTS)
        .where(F.col("list_name").isNotNull() & F.col("SYMBOL").isNotNull())
        .select("list_name", "SYMBOL")
        .distinct()
    )


def listed_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Current equity rows of every watchlist, one copy per list holding the symbol
    (with ``list_name``), and the current derivatives rows of those symbols."""
    members = watchlist_members(spark, folder)
    symbols = members.select("SYMBOL").distinct()
    eq = read_table(spark, folder, EQUITY)
    fo = read_table(spark, folder, DERIVATIVES)
    bars = current_file_rows(eq, restrict_symbols(eq, symbols)).join(
        bounded_broadcast(members), "SYMBOL"
    )
    return bars, current_file_rows(fo, restrict_symbols(fo, symbols))
