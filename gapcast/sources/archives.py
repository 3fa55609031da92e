"""Unpacking landed daily ZIP archives on the executors.

ZIP is not a codec Spark reads, so each archive row (``path``, ``content``)
is unpacked inside an Arrow task.  Archives cannot be split; parallelism comes
from their number, and a task holds its zipped archives and one block of lines.
The task emits one long table:

* ``kind = 'row'``: one data line of a ``.csv`` member, every field as text
  (columns matched by the member's own header, in any order);
* ``kind = 'reject'``: an archive that cannot be read, with the reason;
* ``kind = 'archive'``: one status row per readable archive with the number
  of ``.csv`` members.

Typing, dating and splitting into equity and derivatives rows happen after,
in Spark expressions.
"""

from __future__ import annotations

import csv
import io
import itertools
import posixpath
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapcast.functions.columns import file_date

EQUITIES = "EQUITIES"
DERIVATIVES = "DERIVATIVES"

# Fields read from equity and derivatives members, by header name.
EQUITY_FIELDS = ["SYMBOL", "SERIES", "OPEN", "HIGH", "LOW", "CLOSE", "TOTTRDQTY", "TOTTRDVAL"]
DERIVATIVE_FIELDS = ["INSTRUMENT", "SYMBOL", "EXPIRY_DT", "STRIKE_PR", "OPTION_TYP", "OPEN_INT"]
TEXT_FIELDS = list(dict.fromkeys(EQUITY_FIELDS + DERIVATIVE_FIELDS))

KIND_ROW = "row"
KIND_REJECT = "reject"
KIND_ARCHIVE = "archive"

UNPACKED_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("csv_members", T.IntegerType()),
        *[T.StructField(f, T.StringType()) for f in TEXT_FIELDS],
    ]
)

UNPACKED_ARROW = pa.schema(
    [(f.name, pa.int32() if isinstance(f.dataType, T.IntegerType) else pa.string()) for f in UNPACKED_SCHEMA.fields]
)

# Lines of a daily file held at a time.
BLOCK_LINES = 20_000

EQUITY_TYPES = {
    "SYMBOL": "string", "SERIES": "string", "OPEN": "double", "HIGH": "double",
    "LOW": "double", "CLOSE": "double", "TOTTRDQTY": "bigint", "TOTTRDVAL": "double",
}
DERIVATIVE_TYPES = {
    "INSTRUMENT": "string", "SYMBOL": "string", "EXPIRY_DT": "string", "STRIKE_PR": "double",
    "OPTION_TYP": "string", "OPEN_INT": "bigint",
}


def segment_of(path: Column | str) -> Column:
    """EQUITIES or DERIVATIVES: the folder of that name in the archive path, else NULL."""
    p = F.col(path) if isinstance(path, str) else path
    seg = F.regexp_extract(p, r"(^|/)(EQUITIES|DERIVATIVES)/", 2)
    return F.when(seg != "", seg)


def csv_blocks(content: bytes, size: int = BLOCK_LINES) -> Iterator[tuple[str, list[str], int, list[list[str]]]]:
    """The data lines of every ``.csv`` member: member, header, number of the first line, lines.

    Each member starts with an empty block numbered 0.  Blank lines are skipped
    and not numbered.  Members are unzipped as they are read, so memory
    holds one block; damage shows only when its place is reached.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for member in archive.infolist():
            name = posixpath.basename(member.filename)
            if member.is_dir() or not name.lower().endswith(".csv"):
                continue
            with archive.open(member) as packed:
                reader = csv.reader(io.TextIOWrapper(packed, "utf-8-sig", newline="\n"))
                header = next(reader, [])
                yield name, header, 0, []
                line = 1
                while block := list(itertools.islice(reader, size)):
                    block = [values for values in block if any(values)]
                    yield name, header, line, block
                    line += len(block)


def _rows(kind: str, path: str, count: int = 1, **columns) -> pa.RecordBatch:
    """``count`` rows of the long table; columns not given are NULL."""
    given = {"kind": [kind] * count, "path": [path] * count, **columns}
    return pa.RecordBatch.from_arrays(
        [pa.array(given[f.name], f.type) if f.name in given else pa.nulls(count, f.type) for f in UNPACKED_ARROW],
        schema=UNPACKED_ARROW,
    )


def line_rows(path: str, member: str, header: list[str], first: int, lines: list[list[str]]) -> pa.RecordBatch:
    """Data lines as text fields matched by header name.

    Unnamed columns (e.g. after a trailing comma) and unknown ones are ignored;
    empty and missing fields are NULL.
    """
    columns = list(itertools.zip_longest(*lines, fillvalue=""))
    places = {name.strip(): i for i, name in enumerate(header) if i < len(columns)}
    fields = {f: [v or None for v in columns[places[f]]] for f in TEXT_FIELDS if f in places}
    count = len(lines)
    return _rows(KIND_ROW, path, count, member=[member] * count, line=range(first, first + count), **fields)


def check_archive(content: bytes | None) -> tuple[int, str | None]:
    """The number of ``.csv`` members, and why the archive cannot be read, if so; never raises."""
    if not content:
        return 0, "empty archive"
    try:
        members = sum(first == 0 for _, _, first, _ in csv_blocks(content))
    except (zipfile.BadZipFile, zipfile.LargeZipFile, EOFError, OSError, ValueError,
            csv.Error, zlib.error, NotImplementedError, RuntimeError) as e:
        return 0, f"unreadable archive: {type(e).__name__}: {e}"
    return members, None if members else "no .csv member"


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            content = content.as_py()
            # Read to the end first: a damaged archive gives no rows at all.
            members, reason = check_archive(content)
            if reason is not None:
                yield _rows(KIND_REJECT, path, reason=[reason])
                continue
            for member, header, first, lines in csv_blocks(content):
                if lines:
                    yield line_rows(path, member, header, first, lines)
            yield _rows(KIND_ARCHIVE, path, csv_members=[members])


def landed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The ZIP archives below a landing folder, with the columns of ``landing_files``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", True)
        .load(folder)
    )


def unpack(landing: DataFrame) -> DataFrame:
    """The long table of data lines, rejects and archive status rows of ``landing``."""
    return landing.select("path", "content").mapInArrow(_unpack_batches, UNPACKED_SCHEMA)


def _typed(unpacked: DataFrame, segment: str | None, types: dict[str, str]) -> DataFrame:
    rows = unpacked.where(F.col("kind") == KIND_ROW)
    if segment is not None:
        rows = rows.where(segment_of("path") == segment)
    return rows.select(
        "path",
        "line",
        file_date("member").alias("DATE"),
        *[F.col(c).try_cast(t).alias(c) if t != "string" else F.col(c) for c, t in types.items()],
    )


def equity_lines(unpacked: DataFrame, segment: str | None = EQUITIES) -> DataFrame:
    """Equity data lines: path, line, DATE and the typed equity fields.

    With ``segment=None`` every data line counts (a folder of equity files).
    """
    return _typed(unpacked, segment, EQUITY_TYPES)


def derivative_lines(unpacked: DataFrame, segment: str | None = DERIVATIVES) -> DataFrame:
    """Derivatives data lines: path, line, DATE and the typed derivatives fields."""
    return _typed(unpacked, segment, DERIVATIVE_TYPES)


def rejects(unpacked: DataFrame) -> DataFrame:
    """One row per archive that could not be read: path and reason."""
    return unpacked.where(F.col("kind") == KIND_REJECT).select("path", "reason")


def readable_archives(unpacked: DataFrame) -> DataFrame:
    """One row per readable archive: path and number of ``.csv`` members."""
    return unpacked.where(F.col("kind") == KIND_ARCHIVE).select("path", "csv_members")


STATUS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("readable", T.BooleanType()),
        T.StructField("csv_members", T.IntegerType()),
    ]
)


def _status_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            readable, n = False, 0
            if content is not None and len(content) > 0:
                try:
                    with zipfile.ZipFile(io.BytesIO(content)) as archive:
                        n = sum(
                            1 for m in archive.infolist()
                            if not m.is_dir() and m.filename.lower().endswith(".csv")
                        )
                        readable = archive.testzip() is None
                except (zipfile.BadZipFile, zipfile.LargeZipFile, EOFError, OSError, ValueError,
                        zlib.error, NotImplementedError, RuntimeError):
                    readable = False
            out.append((path, readable, n))
        yield pd.DataFrame.from_records(out, columns=STATUS_SCHEMA.fieldNames())


def archive_status(landing: DataFrame) -> DataFrame:
    """Per archive: whether it opens and passes its checksums, and its ``.csv`` members.

    Members are checked but not parsed, so this is cheaper than ``unpack``.
    """
    return landing.select("path", "content").mapInPandas(_status_batches, STATUS_SCHEMA)
