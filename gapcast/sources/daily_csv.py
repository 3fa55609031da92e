"""Folders of plain daily CSV files, whose columns may differ from file to file.

Spark's CSV reader takes one list of columns per scan.  So the header lines are read
first, files with the same header are read together, and the scans are joined by column
name.  Large files are split over tasks like any other text.
"""

from __future__ import annotations

import csv
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapcast.functions.columns import file_date
from gapcast.session import path_exists

# Files whose header lines are read at the same time.
HEADER_READERS = 16

EQUITY_COLUMNS = {
    "SYMBOL": "string", "SERIES": "string", "OPEN": "double", "HIGH": "double", "LOW": "double",
    "CLOSE": "double", "LAST": "double", "PREVCLOSE": "double", "TOTTRDQTY": "bigint",
    "TOTTRDVAL": "double", "TIMESTAMP": "string", "TOTALTRADES": "bigint", "ISIN": "string",
}
DERIVATIVE_COLUMNS = {
    "INSTRUMENT": "string", "SYMBOL": "string", "EXPIRY_DT": "string", "STRIKE_PR": "double",
    "OPTION_TYP": "string", "OPEN": "double", "HIGH": "double", "LOW": "double", "CLOSE": "double",
    "SETTLE_PR": "double", "CONTRACTS": "bigint", "VAL_INLAKH": "double", "OPEN_INT": "bigint",
    "CHG_IN_OI": "bigint", "TIMESTAMP": "string",
}


def first_line(spark: SparkSession, file: str) -> str | None:
    """The first line of the file at this URI, None if it has none; the rest is not read."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()


def file_headers(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The ``.csv`` files directly in ``folder`` by their header line.

    Only these lines are read, one per daily file; files without any line are left out.
    """
    files = sorted(spark.read.option("pathGlobFilter", "*.csv").text(folder).inputFiles())
    with ThreadPool(HEADER_READERS) as pool:
        lines = pool.map(lambda file: first_line(spark, file), files)
    found: dict[str, list[str]] = {}
    for file, line in zip(files, lines):
        if line is not None:
            found.setdefault(line.removeprefix("\ufeff"), []).append(file)
    return dict(sorted(found.items()))


def column_names(header: str) -> list[str]:
    """The names in a header line; unnamed and repeated columns get names that start with a space."""
    names = [name.strip() for name in next(csv.reader([header.removeprefix("\ufeff")]), [])]
    return [n if n and n not in names[:i] else f" {i}" for i, n in enumerate(names)]


def read_daily_folder(spark: SparkSession, folder: str, columns: dict[str, str]) -> DataFrame:
    """The lines of every ``.csv`` file in ``folder``, with ``file_name`` and ``DATE`` from it.

    ``columns`` names known columns and their types; a value that does not fit its type is
    null.  Columns that only some files have are null for the others, and unknown ones are
    kept as text.  Text stays as written, with outer spaces, commas and quotes; an empty
    field is null.  A missing or empty folder has no rows.
    """
    known = [F.lit(None).cast(t).alias(c) for c, t in columns.items()]
    empty = spark.range(0).select(*known, F.lit(None).cast("string").alias("file_name"))
    scans = [empty]
    for header, paths in (file_headers(spark, folder) if path_exists(spark, folder) else {}).items():
        names = column_names(header)
        layout = T.StructType([T.StructField(n, T.StringType()) for n in names])
        lines = spark.read.schema(layout).options(header=True, escape='"').csv(paths)
        typed = [
            F.col(f"`{n}`").try_cast(columns[n]).alias(n) if n in columns else F.col(f"`{n}`")
            for n in names if not n.startswith(" ")
        ]
        scans.append(lines.select(*typed, F.col("_metadata.file_name").alias("file_name")))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)
    return rows.withColumn("DATE", file_date("file_name"))
