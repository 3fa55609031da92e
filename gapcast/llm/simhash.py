"""Near-duplicate detection with SimHash fingerprints and ball hashing.

Two fingerprints at most ``2 r`` bits apart have a common variant within ``r``
bits of both.  Every distinct fingerprint emits its variants within ``r`` bits,
and fingerprints that meet on a variant are linked.  Texts with the same
fingerprint count once, so a variant is shared by at most as many fingerprints
as its own ball holds (65 for ``r`` = 1) however many copies the corpus has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapcast.llm.components import connected_components
from gapcast.llm.text import staged

HASH_SEED = 42
SHINGLE_BLOCK = 1 << 16


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash of a UTF-8 text over its word shingles, as a signed number.

    A-Z are lower-cased, repeated shingles count each time, and a text of fewer
    words is one shingle.  A text without words has the fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLE_BLOCK):
        spans = zip(starts[at : at + SHINGLE_BLOCK].tolist(), ends[at : at + SHINGLE_BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    bits = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (long) of every row of ``docs``."""

    @F.pandas_udf("long")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_fingerprint(t, shingle) for t in batch], dtype="int64")

    return docs.select("doc_id", fingerprint(F.col("text").cast("binary")).alias("fingerprint"))


def ball(radius: int) -> list[int]:
    """Every 64-bit mask with at most ``radius`` set bits, as signed numbers."""
    masks = [
        reduce(lambda m, bit: m | 1 << bit, bits, 0)
        for size in range(radius + 1)
        for bits in combinations(range(64), size)
    ]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(points: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``max_distance`` bits apart.

    Fingerprints that share a variant are each linked to the smallest of them,
    which connects the same fingerprints as all their pairs would.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even, so that it halves into a whole radius")
    masks = F.array(*[F.lit(m) for m in ball(max_distance // 2)])
    variants = points.select("fingerprint", F.explode(masks).alias("mask")).select(
        F.col("fingerprint").alias("b"), F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant")
    )
    return (
        variants.select("b", F.min("b").over(Window.partitionBy("variant")).alias("a"))
        .where("a <> b")
        .distinct()
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The near-duplicate group of every row of ``docs``.

    Returns ``doc_id, fingerprint, component_id``: the fingerprint as a long and
    the smallest doc_id reachable over links between fingerprints at most
    ``max_distance`` bits apart.  A null text counts as empty; texts without
    words share the fingerprint 0, which links like any other.  component_id is
    null only where no document of the group has an id.  Rows that repeat a
    doc_id are judged one by one.  Other columns are not read.
    """
    signed = staged(fingerprints(docs, shingle), "fingerprints")
    points = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    members = connected_components(fingerprint_links(points, max_distance))
    rooted = points.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return signed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` without near duplicates: the smallest doc_id of each group stays.

    All columns are returned as they are.  Rows that repeat a doc_id stay or go
    together.
    """
    groups = near_duplicates(docs, shingle, max_distance)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("component_id").alias("kept_document")
    )
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_document"]), "left_semi")
