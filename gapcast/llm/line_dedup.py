"""Removal of lines that many documents share.

Hashes of the lines found in more than one document are split into shards, and
each shard becomes a minimal perfect hash with compact arrays beside it: a
fingerprint, how often the line occurs and the document that keeps it.  The
lines of all documents probe these arrays.  Only hashes are shuffled for that;
lines so common that one shard would see too many probes are looked up where the
documents are read, in one more index of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcast.llm.perfect_hash import PerfectHash
from gapcast.llm.text import staged

MIN_CHARACTERS = 10
SHARD_LINES = 50_000
SHARD_PROBES = 250_000
COMMON_LINES = 10_000

LINE_SCHEMA = "doc_id long, line int, high long, low long"
INDEX_SCHEMA = "shard long, levels array<binary>, fingerprints binary, counts binary, owners binary"
PROBE_SCHEMA = f"{LINE_SCHEMA}, shard long"


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: no outer white space, A-Z in lower case."""
    return line.strip().lower()


def hashed_lines(docs: DataFrame, min_characters: int) -> DataFrame:
    """Position and 128-bit hash of every line whose key is long enough."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lines, digests = [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                for number, line in enumerate((text.as_py() or b"").split(b"\n")):
                    key = line_key(line)
                    # Four bytes a character at most: long keys need no decoding.
                    if len(key) >= 4 * min_characters or len(key.decode("utf-8", "replace")) >= min_characters:
                        ids.append(doc_id)
                        lines.append(number)
                        digests.append(xxhash.xxh3_128_digest(key))
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lines, pa.int32()), pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                ["doc_id", "line", "high", "low"],
            )

    named = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    return named.mapInArrow(split, LINE_SCHEMA)


class LineIndex:
    """The arrays of one shard."""

    def __init__(self, levels: list[bytes], fingerprints: bytes, counts: bytes, owners: bytes):
        self.hash = PerfectHash(list(levels))
        self.fingerprints = np.frombuffer(fingerprints, np.uint64)
        self.counts = np.frombuffer(counts, np.uint32)
        self.owners = np.frombuffer(owners, np.int64)

    @staticmethod
    def columns(lines: pd.DataFrame) -> dict[str, list]:
        """The stored form of an index over ``high, low, counts, owner``."""
        high, low = lines["high"].to_numpy().view(np.uint64), lines["low"].to_numpy().view(np.uint64)
        order = np.empty(len(lines), np.int64)
        built = PerfectHash.build(high, low)
        order[built.lookup(high, low)] = np.arange(len(lines))
        counts = np.minimum(lines["counts"].to_numpy()[order], 2**32 - 1).astype(np.uint32)
        return {
            "levels": [built.levels],
            "fingerprints": [low[order].tobytes()],
            "counts": [counts.tobytes()],
            "owners": [lines["owner"].to_numpy()[order].tobytes()],
        }

    def owner_of(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each line is shared, and the document that keeps it."""
        if not len(self.owners):
            return np.zeros(len(high), bool), np.zeros(len(high), np.int64)
        at = self.hash.lookup(high.view(np.uint64), low.view(np.uint64))
        shared = (at >= 0) & (self.fingerprints[at] == low.view(np.uint64)) & (self.counts[at] > 1)
        return shared, self.owners[at]


def probe_common(lines: DataFrame, index: LineIndex, shards: int) -> DataFrame:
    """Settle the most common lines; the others get the number of their shard.

    Returned rows with the shard -1 are lines to drop.
    """

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            high, low = rows["high"].to_numpy(), rows["low"].to_numpy()
            shared, owner = index.owner_of(high, low)
            shard = np.where(shared, -1, high % shards)
            yield rows.assign(shard=shard)[~shared | (owner != rows["doc_id"])]

    return lines.mapInPandas(probe, PROBE_SCHEMA)


def probe_shards(lines: DataFrame, shards: DataFrame) -> DataFrame:
    """Lines to drop among ``lines``, each probing the arrays of its shard.

    A shard's arrays are sorted before its lines, so a task reads them once and
    lets any number of lines pass by.
    """

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, index = None, None
        for rows in batches:
            rows = rows.reset_index(drop=True)
            breaks = np.flatnonzero(np.diff(rows["shard"], prepend=np.nan) != 0)
            for start, end in zip(breaks, [*breaks[1:], len(rows)]):
                part = rows.iloc[start:end]
                if part["is_line"].iloc[0] == 0:
                    stored = part.iloc[0]
                    shard = stored["shard"]
                    index = LineIndex(*stored[["levels", "fingerprints", "counts", "owners"]])
                    part = part.iloc[1:]
                if len(part) and shard == part["shard"].iloc[0]:
                    high, low, ids = (part[c].to_numpy(np.int64) for c in ("high", "low", "doc_id"))
                    shared, owner = index.owner_of(high, low)
                    drop = shared & (owner != ids)
                    yield pd.DataFrame({"doc_id": ids[drop], "line": part["line"].to_numpy(np.int32)[drop]})

    arrays = ["levels", "fingerprints", "counts", "owners"]
    zeros = [F.lit(0).cast(kind).alias(name) for name, kind in (f.split() for f in LINE_SCHEMA.split(", "))]
    nothing = [F.lit(None).cast(shards.schema[c].dataType).alias(c) for c in arrays]
    stored = shards.select("shard", F.lit(0).alias("is_line"), *zeros, *arrays)
    probing = lines.select("shard", F.lit(1).alias("is_line"), "doc_id", "line", "high", "low", *nothing)
    return (
        stored.union(probing)
        .repartition("shard")
        .sortWithinPartitions("shard", "is_line")
        .mapInPandas(probe, "doc_id long, line int")
    )


def repeated_lines(docs: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """``doc_id, line``: every line that another document keeps."""
    lines = staged(hashed_lines(docs, min_characters), "lines")
    shared = staged(
        lines.select("doc_id", "high", "low")
        .groupBy("high", "low")
        .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("counts"))
        .where("owner < last")
        .drop("last"),
        "shared_lines",
    )
    # Few shared lines may still meet many probes, so both set the number of shards.
    shards = max(shared.count() // SHARD_LINES, lines.count() // SHARD_PROBES) + 1
    common = shared.orderBy(F.desc("counts"), "high", "low").limit(COMMON_LINES).toPandas()
    index = LineIndex(*(column[0] for column in LineIndex.columns(common.astype("int64")).values()))

    def build(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": [lines["shard"].iloc[0]], **LineIndex.columns(lines)})

    indexes = shared.withColumn("shard", F.pmod("high", F.lit(shards))).groupBy("shard").applyInPandas(build, INDEX_SCHEMA)
    probed = staged(probe_common(lines, index, shards), "probes")
    settled = probed.where("shard = -1").select("doc_id", "line")
    return settled.union(probe_shards(probed.where("shard >= 0"), indexes))


def drop_repeated_lines(docs: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """The texts of ``docs`` without lines that an earlier document has.

    Texts are split at line feeds.  Lines are equal when they are so without
    outer white space and with A-Z in lower case.  A line of ``min_characters``
    or more found in several documents stays only in the smallest doc_id, there
    with all its repeats.  Returns ``doc_id, text, n_lines, n_dropped``, one row
    per row of ``docs``.  A null text is one empty line.  Rows without doc_id
    keep all their lines, and rows that repeat a doc_id are taken as copies of
    one document.  Other columns are not read.
    """

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, drops in batches:
            out = []
            for text, drop in zip(texts, drops):
                lines = (text or "").split("\n")
                gone = set() if drop is None else set(drop)
                kept = [line for number, line in enumerate(lines) if number not in gone]
                out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
            yield pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    drops = (
        repeated_lines(docs, min_characters)
        .groupBy(F.col("doc_id").alias("cut_document"))
        .agg(F.collect_list("line").alias("drops"))
    )
    return (
        docs.select("doc_id", "text")
        .join(drops, F.col("doc_id") == F.col("cut_document"), "left")
        .select("doc_id", cut("text", "drops").alias("cut"))
        .select("doc_id", "cut.*")
    )
