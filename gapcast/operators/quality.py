"""Data-quality reports over the landed file rows.

Every report is a chain of aggregates that shrink the data before the next
shuffle: exact repeats are counted by grouping on all columns (a repeated row
becomes one row with a count), then per symbol, then per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapcast.functions.columns import weekdays_between
from gapcast.operators.open_interest import KNOWN_INSTRUMENTS, OPTION_INSTRUMENTS

PRICE_COLUMNS = ["OPEN", "HIGH", "LOW", "CLOSE"]

# Rows that one task compares when it looks for exact repeats.
COMPARED_ROWS = 250_000


def _missing(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def _sum_if(cond: Column, weight: str = "_c") -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(weight))), F.lit(0)).cast("bigint")


def counted_rows(rows: DataFrame) -> DataFrame:
    """Every different row, ``landed_at`` aside, with its number of copies ``_c``.

    A task remembers all rows that it compares, so rows are dealt out beforehand, to more
    tasks the more there are.  Doubles take no part in the dealing, since Spark groups
    them by another form of their value.
    """
    keys = [c for c, kind in rows.dtypes if kind != "double" and c != "landed_at"]
    dealt = rows.drop("landed_at").repartition(max(1, -(-rows.count() // COMPARED_ROWS)), *keys)
    return dealt.groupBy(*dealt.columns).agg(F.count(F.lit(1)).alias("_c"))


def bar_quality(rows: DataFrame) -> DataFrame:
    """Per equity file: rows, zero-volume bars, value without volume, missing values,
    exact repeats and symbols with more than one bar.

    ``rows`` are current file rows with NaN kept as NaN, dated by file name.
    """
    distinct = counted_rows(rows)
    qty, val = F.col("TOTTRDQTY"), F.col("TOTTRDVAL")
    missing = _missing("OPEN")
    for c in ["HIGH", "LOW", "CLOSE", "TOTTRDQTY", "TOTTRDVAL"]:
        missing = missing | (F.col(c).isNull() if c == "TOTTRDQTY" else _missing(c))
    per_symbol = distinct.groupBy("file_name", "DATE", "SYMBOL").agg(
        F.sum("_c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        _sum_if((qty == 0) & (val == 0)).alias("zero_volume"),
        _sum_if((qty == 0) & (val > 0) & ~F.isnan(val)).alias("value_without_volume"),
        _sum_if(missing).alias("missing_values"),
    )
    return per_symbol.groupBy("file_name", "DATE").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("zero_volume").cast("bigint").alias("zero_volume"),
        F.sum("value_without_volume").cast("bigint").alias("value_without_volume"),
        F.sum("missing_values").cast("bigint").alias("missing_values"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.count(F.when(F.col("rows") >= 2, F.lit(1))).cast("bigint").alias("multi_bar_symbols"),
    )


def contract_quality(rows: DataFrame) -> DataFrame:
    """Per derivatives file: rows, unknown instrument or option codes, missing open
    interest and exact repeats (codes compared as written)."""
    distinct = counted_rows(rows)
    inst, typ = F.col("INSTRUMENT"), F.col("OPTION_TYP")
    unknown_inst = inst.isNull() | ~inst.isin(*KNOWN_INSTRUMENTS)
    unknown_type = inst.isin(*OPTION_INSTRUMENTS) & (typ.isNull() | ~typ.isin("CE", "PE"))
    return distinct.groupBy("file_name", "DATE").agg(
        F.sum("_c").cast("bigint").alias("rows"),
        _sum_if(unknown_inst).alias("unknown_instrument"),
        _sum_if(F.coalesce(unknown_type, F.lit(False))).alias("unknown_option_type"),
        _sum_if(F.col("OPEN_INT").isNull()).alias("missing_open_interest"),
        (F.sum("_c") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def duplicate_bar_days(rows: DataFrame) -> DataFrame:
    """Symbol-sessions with two or more bars: count, sorted series, whether all are equal.

    A group is one symbol on one day, a handful of rows at most, so the
    series list is bounded.
    """
    everything = F.struct(*[F.col(c) for c in rows.columns])
    series = F.transform(
        F.sort_array(F.collect_list(F.struct(F.col("SERIES").alias("s")))), lambda x: x["s"]
    )
    return (
        rows.groupBy("SYMBOL", "DATE")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            series.alias("series"),
            F.min(everything).eqNullSafe(F.max(everything)).alias("identical"),
        )
        .where(F.col("bars") >= 2)
    )


def price_sanity_violations(rows: DataFrame) -> DataFrame:
    """Bars whose high, low, open and close contradict each other."""
    o, h, lo, c = (F.col(x) for x in PRICE_COLUMNS)
    present = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
    bad = (h < lo) | (h < o) | (h < c) | (lo > o) | (lo > c)
    return rows.where(present & bad).select("SYMBOL", "DATE", "SERIES", *PRICE_COLUMNS)


def session_gaps(rows: DataFrame) -> DataFrame:
    """Per symbol: first and last session, sessions, weekdays without a bar in between
    and the longest stretch of weekdays between two consecutive bars."""
    days = rows.select("SYMBOL", "DATE").distinct()
    w = Window.partitionBy("SYMBOL").orderBy("DATE")
    prev = F.lag("DATE").over(w)
    between = weekdays_between(F.date_add(prev, 1), F.date_sub(F.col("DATE"), 1))
    spans = days.withColumn("span", F.coalesce(between, F.lit(0)))
    is_weekday = F.weekday("DATE") < 5
    return spans.groupBy("SYMBOL").agg(
        F.min("DATE").alias("first_date"),
        F.max("DATE").alias("last_date"),
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(is_weekday, F.lit(1))).alias("_weekday_sessions"),
        F.max("span").cast("bigint").alias("longest_span"),
    ).select(
        "SYMBOL", "first_date", "last_date", "sessions",
        (weekdays_between("first_date", "last_date") - F.col("_weekday_sessions"))
        .cast("bigint").alias("missing_weekdays"),
        "longest_span",
    )


def text_variants(symbols: DataFrame) -> DataFrame:
    """Normalized symbols (trimmed, upper case) written in two or more raw ways.

    ``symbols`` has one column SYMBOL with one row per table row.  Rows are
    first counted per raw text, so each normalized group holds only its few
    distinct spellings.
    """
    normalized = F.upper(F.regexp_replace(F.col("SYMBOL"), r"^\s+|\s+$", ""))
    per_text = (
        symbols.where(F.col("SYMBOL").isNotNull())
        .groupBy("SYMBOL")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("normalized", normalized)
    )
    return (
        per_text.groupBy("normalized")
        .agg(
            F.sort_array(F.collect_list("SYMBOL")).alias("variants"),
            F.coalesce(
                F.sum(F.when(F.col("SYMBOL") != F.col("normalized"), F.col("n"))), F.lit(0)
            ).cast("bigint").alias("rows"),
        )
        .where(F.size("variants") >= 2)
    )


def multiset_difference(tagged: DataFrame, keys: list[str], side: str = "_side") -> DataFrame:
    """Per ``keys``: rows only on side ``"latest"`` and only on side ``"previous"``, as multisets.

    ``tagged`` holds both sides, told apart by column ``side``.  One aggregate
    counts every distinct row on each side, so repeats count, no rows are
    paired and a large file is spread over the shuffle by its full row.
    """
    cols = [c for c in tagged.columns if c != side]
    counted = tagged.groupBy(*cols).agg(
        F.count(F.when(F.col(side) == "latest", F.lit(1))).alias("_a"),
        F.count(F.when(F.col(side) == "previous", F.lit(1))).alias("_b"),
    )
    return counted.groupBy(*keys).agg(
        F.sum(F.greatest(F.col("_a") - F.col("_b"), F.lit(0))).cast("bigint").alias("only_latest"),
        F.sum(F.greatest(F.col("_b") - F.col("_a"), F.lit(0))).cast("bigint").alias("only_previous"),
    )
