"""From a landing folder of ZIP archives to a ranked forecast of everything in it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gapcast.ml.forest import ForestModel
from gapcast.operators.bars import with_vwap
from gapcast.operators.features import LATEST_COLUMNS, MODEL_FEATURES, all_present
from gapcast.operators.open_interest import open_interest_totals
from gapcast.plans.landing import read_unpacked, unpack_to_store
from gapcast.plans.model import REPORT_SCHEMA, ranked_rows
from gapcast.session import path_exists, work_dir
from gapcast.sources import archives
from gapcast.sources.csv_files import FEATURE_SCHEMA, read_csv_table, write_csv_table
from gapcast.sources.deliveries import clean_doubles

log = logging.getLogger(__name__)

FOLDER_REPORT_SCHEMA = T.StructType(
    [REPORT_SCHEMA["DATE"], REPORT_SCHEMA["SYMBOL"], *[FEATURE_SCHEMA[c] for c in MODEL_FEATURES], *REPORT_SCHEMA.fields[2:]]
)


def store_folder_features(spark: SparkSession, landing_folder: str, out: str) -> None:
    """Unpack every archive below ``landing_folder``; write ``out/features`` and ``out/rejects``.

    Each bar with all nine model features becomes a row; no next open is needed.
    ``rejects`` lists the archives that could not be read, with the reason.
    """
    unpacked = read_unpacked(spark, unpack_to_store(spark, archives.landed_archives(spark, landing_folder)))
    archives.rejects(unpacked).write.parquet(f"{out}/rejects")
    bars = with_vwap(clean_doubles(archives.equity_lines(unpacked)))
    features = bars.join(open_interest_totals(archives.derivative_lines(unpacked)), ["SYMBOL", "DATE"])
    features.where(all_present(MODEL_FEATURES)).select(*LATEST_COLUMNS).write.parquet(f"{out}/features")


def forecast_stored_features(spark: SparkSession, table: str, model: ForestModel, report: str) -> DataFrame:
    """Score the feature table at ``table`` and export the ranked rows as CSV to ``report``.

    A missing or empty table gives a warning and no rows, and nothing is written.
    """
    rows = spark.read.parquet(table) if path_exists(spark, table) else None
    if rows is None or rows.isEmpty():
        log.warning("no stored features at %s; no report written", table)
        return spark.createDataFrame([], FOLDER_REPORT_SCHEMA)
    ranked = ranked_rows(model, rows).select(*FOLDER_REPORT_SCHEMA.fieldNames())
    write_csv_table(ranked.orderBy("DATE", "position"), report)
    return read_csv_table(spark, report, FOLDER_REPORT_SCHEMA)


def forecast_landing_folder(
    spark: SparkSession, landing_folder: str, model: ForestModel, out: str | None = None
) -> DataFrame:
    """Rank every symbol and session found in a folder of landed archives by its chance to open higher.

    Features, rejects and the report are written below ``out`` (default: a fresh
    folder below the checkpoint root).
    """
    out = out or work_dir(spark, "folder_forecast")
    store_folder_features(spark, landing_folder, out)
    return forecast_stored_features(spark, f"{out}/features", model, f"{out}/report")
