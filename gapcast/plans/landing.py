"""Backfill window, expected archives and landed-archive ingestion.

The backfill window is the year of weekdays ending on the newest session; for
every weekday two archives are expected, one per segment.  Landed archives are
unpacked once into a store below the checkpoint root, from which the equity
rows, the derivatives side output and the reject list are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcast.functions.columns import file_date
from gapcast.session import work_dir
from gapcast.sources import archives
from gapcast.sources.deliveries import is_csv_file
from gapcast.sources.tables import EQUITY, LANDING, read_table

# Calendar days before the newest session that the backfill window reaches.
BACKFILL_DAYS = 365

SEGMENT_PREFIX = {archives.EQUITIES: "cm", archives.DERIVATIVES: "fo"}


def weekdays_ending(end: DataFrame, days: int = BACKFILL_DAYS) -> DataFrame:
    """Monday-to-Friday dates in ``[E - days, E]`` for the one-row, one-column ``end``.

    No holidays are removed.  ``end`` is a single aggregate row, so the
    sequence is generated in one small task.
    """
    e = F.col(end.columns[0])
    return (
        end.where(e.isNotNull())
        .select(F.explode(F.sequence(F.date_sub(e, days), e)).alias("DATE"))
        .where(F.weekday("DATE") < 5)
    )


def newest_equity_session(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, EQUITY).where(is_csv_file()).select("file_name")
    return rows.agg(F.max(file_date("file_name")).alias("E"))


def weekday_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The weekdays of the one-year backfill window ending on the newest equity session."""
    return weekdays_ending(newest_equity_session(spark, folder))


def archive_path(d: Column, segment: str) -> Column:
    """``SEGMENT/YYYY/MON/xxDDMONYYYYbhav.csv.zip`` for date ``d``."""
    mon = F.upper(F.date_format(d, "MMM"))
    yyyy = F.date_format(d, "yyyy")
    dd = F.date_format(d, "dd")
    return F.concat(
        F.lit(segment + "/"), yyyy, F.lit("/"), mon, F.lit("/" + SEGMENT_PREFIX[segment]),
        dd, mon, yyyy, F.lit("bhav.csv.zip"),
    )


def expected_archives(calendar: DataFrame) -> DataFrame:
    """Two expected archive paths per calendar date."""
    out = None
    for segment in (archives.EQUITIES, archives.DERIVATIVES):
        part = calendar.select(
            "DATE", F.lit(segment).alias("segment"), archive_path(F.col("DATE"), segment).alias("path")
        )
        out = part if out is None else out.unionByName(part)
    return out


def landed_suffixes(landing: DataFrame) -> DataFrame:
    """The ``SEGMENT/YYYY/MON/name`` tail after a '/' of every landed path."""
    tail = F.regexp_extract(F.col("path"), r"/((EQUITIES|DERIVATIVES)/[^/]+/[^/]+/[^/]+)$", 1)
    return landing.select(tail.alias("path")).where(F.col("path") != "").distinct()


def archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per backfill weekday and segment: the expected archive path and whether it landed.

    Both sides are a few hundred rows per year of calendar and a few rows per
    landed archive; the equi-join on the path lets the planner broadcast.
    """
    expected = expected_archives(weekday_calendar(spark, folder))
    landed = landed_suffixes(read_table(spark, folder, LANDING).select("path")).withColumn(
        "landed", F.lit(True)
    )
    return expected.join(landed, "path", "left").select(
        "DATE", "segment", "path", F.coalesce(F.col("landed"), F.lit(False)).alias("landed")
    )


def unpack_to_store(spark: SparkSession, landing: DataFrame, out: str | None = None) -> str:
    """Unpack every archive of ``landing`` once into a Parquet store; return its folder.

    The store holds the long table of ``archives.unpack``, partitioned by
    kind, so the three outputs are read without unzipping again.
    """
    out = out or work_dir(spark, "archives")
    archives.unpack(landing).write.mode("overwrite").partitionBy("kind").parquet(out)
    return out


def read_unpacked(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(archives.UNPACKED_SCHEMA).parquet(store)


def archive_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Equity data lines of all landed archives (see ``archive_outputs`` for the rest)."""
    return archive_outputs(spark, folder, out)["equity"]


def archive_derivative_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Derivatives data lines of all landed archives, typed like the equity lines."""
    return archive_outputs(spark, folder, out)["derivatives"]


def archive_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Landed archives that could not be read, one row each with the reason."""
    return archive_outputs(spark, folder, out)["rejects"]


def archive_outputs(spark: SparkSession, folder: str, out: str | None = None) -> dict[str, DataFrame]:
    """``equity`` lines, ``derivatives`` side output and ``rejects`` of the landed archives."""
    store = unpack_to_store(spark, read_table(spark, folder, LANDING), out)
    unpacked = read_unpacked(spark, store)
    return {
        "equity": archives.equity_lines(unpacked),
        "derivatives": archives.derivative_lines(unpacked),
        "rejects": archives.rejects(unpacked),
    }


def landing_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per weekday of the window ending on the newest archive date: which segments
    landed readable, and whether neither did."""
    landing = read_table(spark, folder, LANDING)
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    prefix = F.substring(name, 1, 2)
    dated = landing.select(
        "path",
        file_date(name).alias("DATE"),
        F.when(prefix == "cm", F.lit(archives.EQUITIES))
        .when(prefix == "fo", F.lit(archives.DERIVATIVES)).alias("segment"),
    )
    end = dated.where(F.col("segment").isNotNull()).agg(F.max("DATE").alias("E"))
    status = archives.archive_status(landing)
    good = (
        dated.join(status, "path")
        .where(F.col("readable") & (F.col("csv_members") > 0) & F.col("segment").isNotNull())
        .groupBy("DATE")
        .agg(
            F.max(F.col("segment") == archives.EQUITIES).alias("has_equity"),
            F.max(F.col("segment") == archives.DERIVATIVES).alias("has_derivatives"),
        )
    )
    out = weekdays_ending(end).join(good, "DATE", "left")
    has_eq = F.coalesce(F.col("has_equity"), F.lit(False))
    has_fo = F.coalesce(F.col("has_derivatives"), F.lit(False))
    return out.select(
        "DATE", has_eq.alias("has_equity"), has_fo.alias("has_derivatives"),
        (~has_eq & ~has_fo).alias("missing"),
    )
