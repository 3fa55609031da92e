"""Text rules and table helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcast.session import work_dir

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, whatever characters their names hold."""
    return F.struct(*[df["`" + c.replace("`", "``") + "`"] for c in df.columns])


def word_count(text: Column) -> Column:
    """Number of words in ``text``; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def remainder(doc_id: Column, divisor: int) -> Column:
    """A fixed fold for each document: the CRC-32 of its id as text, modulo ``divisor``."""
    return F.crc32(doc_id.cast("string")) % divisor


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps start from the files, so nothing before them is computed twice
    and the loss of an executor costs only the running step.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
