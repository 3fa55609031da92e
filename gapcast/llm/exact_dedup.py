"""Exact deduplication: texts that are equal once A-Z are lower-cased.

A 128-bit content hash groups the texts, and the grouping key also holds the
text itself, so texts that share a hash are told apart byte by byte.  Copies
merge before the shuffle: a text with millions of copies sends one row per
input partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcast.llm.text import ascii_lower, whole_row

SMALLEST_LONG = -(2**63)


def content_hash(text: Column) -> Column:
    """128-bit hash of a text, as 16 bytes."""
    return F.unhex(F.md5(text))


def normalised(text: Column) -> Column:
    return ascii_lower(F.coalesce(text, F.lit("")))


def duplicate_groups(
    docs: DataFrame, hash_text: Callable[[Column], Column] = content_hash
) -> DataFrame:
    """One row per row of ``docs`` with the document that stands for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  The largest
    doc_id of a group stays.  A null text equals an empty one.  A row without
    doc_id joins its group and is kept only where no copy has an id; rows that
    repeat the kept doc_id are all marked as kept.  Other columns are not read.
    """
    text = normalised(F.col("text"))
    rows = docs.select("doc_id", hash_text(text).alias("hash"), text.alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    groups = (
        rows.groupBy("hash", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", digest, "keep_id", "group_size")
    )
    return (
        rows.select("doc_id", "hash", digest)
        .join(groups, ["hash", "digest"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_duplicates(
    docs: DataFrame, hash_text: Callable[[Column], Column] = content_hash
) -> DataFrame:
    """``docs`` with one row per distinct text: the one with the largest doc_id.

    Exactly one row of each group stays, also when rows repeat or have no id.
    All columns of ``docs`` are returned as they are.
    """
    text = normalised(F.col("text"))
    order = F.coalesce(F.col("doc_id"), F.lit(SMALLEST_LONG))
    return (
        docs.select(hash_text(text).alias("hash"), text.alias("key"), order.alias("order"), whole_row(docs).alias("row"))
        .groupBy("hash", "key")
        .agg(F.max_by("row", "order").alias("row"))
        .select("row.*")
    )
