"""Feature-table jobs: the watchlist training set, the market-wide panel,
the newest session's scoring rows and the raw next-session gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapcast.operators.bars import labelled_bars
from gapcast.operators.features import FEATURE_COLUMNS, feature_table, latest_session_features
from gapcast.operators.open_interest import open_interest_totals
from gapcast.plans.inputs import derivative_rows, equity_rows, listed_rows, watchlisted_rows
from gapcast.session import work_dir
from gapcast.sources.csv_files import FEATURE_SCHEMA, read_csv_table, write_csv_table
from gapcast.sources.daily_csv import DERIVATIVE_COLUMNS, EQUITY_COLUMNS, read_daily_folder
from gapcast.sources.deliveries import clean_doubles
from gapcast.sources.store import write_by_date


def watchlist_features(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled feature table of the core watchlist's symbols (not written)."""
    eq, fo = watchlisted_rows(spark, folder)
    return feature_table(eq, fo)


def training_set_backfill(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the watchlist's labelled feature table from all landed rows and write it.

    The table is written as CSV with a header, in feature-table column order,
    sorted by SYMBOL then DATE, to ``out`` (default: a fresh folder below the
    checkpoint root); the written table is read back and returned.
    """
    out = out or work_dir(spark, "training_set")
    write_csv_table(watchlist_features(spark, folder).orderBy("SYMBOL", "DATE"), out)
    return read_csv_table(spark, out, FEATURE_SCHEMA)


def feature_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled feature table of every symbol in the files."""
    return feature_table(equity_rows(spark, folder), derivative_rows(spark, folder))


def latest_features(spark: SparkSession, folder: str) -> DataFrame:
    """The watchlist's newest-session rows with the nine model features."""
    eq, fo = watchlisted_rows(spark, folder)
    return latest_session_features(eq, fo)


def latest_features_by_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every named watchlist's newest-session rows with the nine model features and ``list_name``."""
    bars, contracts = listed_rows(spark, folder)
    return latest_session_features(bars, contracts, group=["list_name"])


def next_session_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Every current equity bar with its next open, gap and label, nothing dropped."""
    return labelled_bars(equity_rows(spark, folder)).select(
        "SYMBOL", "DATE", "SERIES", "OPEN", "CLOSE", "NEXT_OPEN", "GAP", "GAP_PCT", "GAP_LABEL"
    )


def open_interest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Call and put open interest and the put/call ratio per symbol and session."""
    return open_interest_totals(derivative_rows(spark, folder)).select(
        "SYMBOL", "DATE", "CALL_OI", "PUT_OI", "PCR"
    )



def csv_folder_features(spark: SparkSession, equity: str, derivatives: str, out: str | None = None) -> DataFrame:
    """The labelled feature table of every symbol in two folders of plain daily CSV files.

    All rows are first stored as Parquet by session below ``out``, in ``bars`` and
    ``contracts``, with every column that any file has.  The feature table is then written
    to ``features`` as CSV, sorted by SYMBOL then DATE, and read back.  A file counts if its
    name ends in ``.csv``; files of one name cannot repeat, so there are no later deliveries.
    """
    out = out or work_dir(spark, "csv_backfill")
    stored = []
    for folder, columns, name in ((equity, EQUITY_COLUMNS, "bars"), (derivatives, DERIVATIVE_COLUMNS, "contracts")):
        rows = clean_doubles(read_daily_folder(spark, folder, columns))
        write_by_date(rows, f"{out}/{name}", gathered=True)
        stored.append(spark.read.schema(rows.schema).parquet(f"{out}/{name}"))
    write_csv_table(feature_table(*stored).orderBy("SYMBOL", "DATE"), f"{out}/features")
    return read_csv_table(spark, f"{out}/features", FEATURE_SCHEMA)
