"""Data-quality and delivery jobs over the landed file rows.

They answer why a bar does or does not reach the feature table: defects per
file, repeated and contradictory bars, symbols written in several ways, late
and repeated deliveries, and what a watchlist entry actually has behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapcast.functions.columns import file_date, parse_day_month_year, utc_date
from gapcast.operators import quality
from gapcast.operators.bars import with_next_open, with_vwap
from gapcast.operators.features import feature_table
from gapcast.operators.open_interest import open_interest_totals
from gapcast.operators.symbols import restrict_symbols
from gapcast.plans.inputs import derivative_rows, equity_rows
from gapcast.session import bounded_broadcast
from gapcast.sources.deliveries import current_file_rows, is_csv_file
from gapcast.sources.tables import DERIVATIVES, EQUITY, WATCHLISTS, read_table

SOURCE_TABLES = (EQUITY, DERIVATIVES)


def bar_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per current equity file: rows, zero-volume bars, value without volume,
    rows with missing values, exact repeats and symbols with several bars."""
    rows = current_file_rows(read_table(spark, folder, EQUITY), clean=False)
    return quality.bar_quality(rows)


def contract_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per current derivatives file: unknown codes, missing open interest, exact repeats."""
    rows = current_file_rows(read_table(spark, folder, DERIVATIVES), clean=False)
    return quality.contract_quality(rows)


def duplicate_bar_days(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol-sessions with two or more equity bars."""
    return quality.duplicate_bar_days(equity_rows(spark, folder))


def price_sanity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Equity bars whose high, low, open and close contradict each other."""
    return quality.price_sanity_violations(equity_rows(spark, folder))


def session_gaps_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: first and last session, weekdays without a bar, longest break."""
    return quality.session_gaps(equity_rows(spark, folder))


def symbol_text_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols written in several ways that differ only in case or outer spaces."""
    texts = None
    for name in (EQUITY, DERIVATIVES, WATCHLISTS):
        t = read_table(spark, folder, name).select("SYMBOL")
        texts = t if texts is None else texts.unionByName(t)
    return quality.text_variants(texts)


def options_without_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Open-interest rows whose symbol has no equity bar on that session."""
    oi = open_interest_totals(derivative_rows(spark, folder))
    bar_days = equity_rows(spark, folder).select("SYMBOL", "DATE")
    return oi.join(bar_days, ["SYMBOL", "DATE"], "left_anti").select(
        "SYMBOL", "DATE", "CALL_OI", "PUT_OI"
    )


def dropped_bar_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: bars, bars kept in the market-wide panel and why the others were dropped.

    The open-interest keys are one row per (SYMBOL, DATE); they meet the bars
    in a left join on those keys, so no bar is multiplied.
    """
    bars = with_next_open(with_vwap(equity_rows(spark, folder)))
    oi_keys = (
        open_interest_totals(derivative_rows(spark, folder))
        .select("SYMBOL", "DATE", F.lit(True).alias("_has_oi"))
    )
    flagged = bars.join(oi_keys, ["SYMBOL", "DATE"], "left").select(
        "SYMBOL",
        F.col("NEXT_OPEN").isNull().alias("no_next_open"),
        F.col("VWAP").isNull().alias("no_vwap"),
        F.col("_has_oi").isNull().alias("no_open_interest"),
        (F.col("OPEN").isNull() | F.col("HIGH").isNull() | F.col("LOW").isNull()
         | F.col("CLOSE").isNull()).alias("missing_price"),
    )
    reasons = ["no_next_open", "no_vwap", "no_open_interest", "missing_price"]
    dropped = F.lit(False)
    for r in reasons:
        dropped = dropped | F.col(r)
    return flagged.groupBy("SYMBOL").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(~dropped, F.lit(1))).alias("kept"),
        *[F.count(F.when(F.col(r), F.lit(1))).alias(r) for r in reasons],
    )


def watchlist_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per watchlist entry: entries, equity sessions, open-interest sessions, panel rows.

    Every per-symbol count needs only that symbol's rows, so both file tables
    are first cut down to the listed symbols (an IN filter at the scan).
    """
    lists = read_table(spark, folder, WATCHLISTS)
    entries = lists.groupBy("list_name", "SYMBOL").agg(F.count(F.lit(1)).alias("entries"))
    symbols = lists.select("SYMBOL").distinct()
    eq_raw = read_table(spark, folder, EQUITY)
    fo_raw = read_table(spark, folder, DERIVATIVES)
    eq = current_file_rows(eq_raw, restrict_symbols(eq_raw, symbols))
    fo = current_file_rows(fo_raw, restrict_symbols(fo_raw, symbols))
    bar_days = eq.groupBy("SYMBOL").agg(F.count_distinct("DATE").alias("bar_days"))
    oi_days = open_interest_totals(fo).groupBy("SYMBOL").agg(F.count(F.lit(1)).alias("oi_days"))
    feature_rows = feature_table(eq, fo).groupBy("SYMBOL").agg(
        F.count(F.lit(1)).alias("feature_rows")
    )
    out = entries
    for counts in (bar_days, oi_days, feature_rows):
        out = out.join(counts, "SYMBOL", "left")
    return out.select(
        "list_name",
        "SYMBOL",
        F.col("entries").cast("bigint").alias("entries"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("bar_days", "oi_days", "feature_rows")],
    )


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (source table, file name, landing) with its row count."""
    out = None
    for name in SOURCE_TABLES:
        d = (
            read_table(spark, folder, name)
            .groupBy("file_name", "landed_at")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("source_table", F.lit(name))
        )
        out = d if out is None else out.unionByName(d)
    return out


def late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery of every daily file with its landing lag, order and whether it counts.

    The deliveries are one row per landing, so the window over a file's
    deliveries holds a handful of rows.
    """
    d = _deliveries(spark, folder)
    w = Window.partitionBy("source_table", "file_name")
    lag = F.datediff(utc_date("landed_at"), F.col("file_date"))
    return (
        d.withColumn("file_date", file_date("file_name"))
        .withColumn("delivery_no", F.row_number().over(w.orderBy("landed_at")))
        .withColumn("deliveries", F.count(F.lit(1)).over(w))
        .select(
            "source_table",
            "file_name",
            "file_date",
            "landed_at",
            F.col("rows").cast("bigint").alias("rows"),
            lag.cast("int").alias("lag_days"),
            (lag > 0).alias("late"),
            F.col("delivery_no").cast("int").alias("delivery_no"),
            (F.col("delivery_no") < F.col("deliveries")).alias("superseded"),
        )
    )


def file_date_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Daily files whose printed TIMESTAMP differs from the date in their name."""
    out = None
    for name in SOURCE_TABLES:
        rows = (
            read_table(spark, folder, name)
            .where(is_csv_file())
            .select("file_name", "TIMESTAMP")
            .withColumn("file_date", file_date("file_name"))
            .withColumn("printed", parse_day_month_year("TIMESTAMP"))
            .where(F.col("printed").isNull() | ~F.col("printed").eqNullSafe(F.col("file_date")))
            .groupBy("file_name", "file_date")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.sort_array(F.collect_set("printed")).alias("printed_dates"),
            )
            .withColumn("source_table", F.lit(name))
        )
        out = rows if out is None else out.unionByName(rows)
    return out.select(
        "source_table", "file_name", "file_date", F.col("rows").cast("bigint").alias("rows"),
        "printed_dates",
    )


def redelivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """For files delivered twice or more: the latest delivery against the one before it.

    The two deliveries' rows are tagged through a broadcast of the delivery
    list (one row per landing, size-checked) and compared as multisets in one
    aggregate over the full row.
    """
    out = None
    for name in SOURCE_TABLES:
        raw = read_table(spark, folder, name)
        d = raw.select("file_name", "landed_at").distinct()
        w = Window.partitionBy("file_name")
        ranked = (
            d.withColumn("_k", F.row_number().over(w.orderBy(F.desc("landed_at"))))
            .withColumn("deliveries", F.count(F.lit(1)).over(w))
            .where((F.col("deliveries") >= 2) & (F.col("_k") <= 2))
        )
        roles = ranked.select(
            "file_name", "landed_at",
            F.when(F.col("_k") == 1, F.lit("latest")).otherwise(F.lit("previous")).alias("_side"),
        )
        tagged = raw.join(bounded_broadcast(roles), ["file_name", "landed_at"], "inner").drop(
            "landed_at"
        )
        diff = quality.multiset_difference(tagged, ["file_name"])
        sizes = (
            tagged.groupBy("file_name")
            .agg(
                F.count(F.when(F.col("_side") == "latest", F.lit(1))).alias("rows_latest"),
                F.count(F.when(F.col("_side") == "previous", F.lit(1))).alias("rows_previous"),
            )
        )
        info = ranked.groupBy("file_name").agg(
            F.first("deliveries").alias("deliveries"), F.max("landed_at").alias("latest_landed_at")
        )
        part = (
            info.join(sizes, "file_name", "left")
            .join(diff, "file_name", "left")
            .withColumn("source_table", F.lit(name))
        )
        out = part if out is None else out.unionByName(part)
    return out.select(
        "source_table",
        "file_name",
        F.col("deliveries").cast("bigint").alias("deliveries"),
        "latest_landed_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows_latest", "rows_previous", "only_latest", "only_previous")],
    )
