"""Near-duplicate detection by word shingles with SuperMinHash signatures.

Every shingle of a text ranks all slots of the signature in an order of its own, and a
slot keeps the lowest rank it is given.  The ranks of one shingle are correlated, no two
slots get the same, which makes estimates vary less than independent hashes do, and the
ranking stops once no slot can fall any lower.

Texts that agree on a band of slots meet in a bucket.  Sets that meet are compared in
full in two steps, and linked texts are grouped.  First, each set is compared with the
first one of its buckets.  That joins nearly all copies of a text.  In buckets that still
hold several groups, the sets outside the largest group are then compared with all sets
met around that group, in blocks of bounded size.  No pair that met is left out, unless
its sets are already in one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcast.llm.components import connected_components
from gapcast.llm.text import staged
from gapcast.session import bounded_broadcast

# With a prime number of slots, start + rank * step visits every slot once, and two
# slots get any two ranks equally often, as in a random order.
SLOTS = 127
BAND = 4
BANDS = SLOTS // BAND
UNSET = np.iinfo(np.uint64).max

# Shingles ranked, and shingles compared, at a time in one task.
RANKED_AT_ONCE = 1 << 18
COMPARED_AT_ONCE = 1 << 21

# Most documents whose ids are sent to every task that reads texts: 8 MB of ids.
HOLDERS_SENT = 1_000_000

SIGNED = "doc_id long, n_shingles long, set binary, bands array<long>"


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``size``-word shingles of a text."""
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1]
    spans = zip(starts.tolist(), ends[size - 1 :].tolist())
    return np.unique(np.fromiter((xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in spans), np.uint64, len(starts)))


def mixed(values: np.ndarray, salt: int) -> np.ndarray:
    """A well-spread 64-bit hash of each value."""
    values = values + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lower_slots(slots: np.ndarray, shingles: np.ndarray, owner: np.ndarray) -> None:
    """Give every slot (row ``owner`` of ``slots``) the lowest rank of ``shingles``.

    A rank's fraction breaks ties between shingles that rank a slot alike.
    """
    start = (mixed(shingles, -1) % np.uint64(SLOTS)).astype(np.int64)
    step = (mixed(shingles, -2) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    flat = slots.reshape(-1)
    for rank in range(SLOTS):
        value = (mixed(shingles, rank) >> np.uint64(32)) | np.uint64(rank << 32)
        np.minimum.at(flat, owner * SLOTS + (start + rank * step) % SLOTS, value)
        rows = np.unique(owner)
        going = np.zeros(len(slots), bool)
        going[rows] = slots[rows].max(axis=1) >= np.uint64((rank + 1) << 32)
        keep = going[owner]
        if not keep.any():
            return
        shingles, owner, start, step = shingles[keep], owner[keep], start[keep], step[keep]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``SLOTS`` values per set; empty sets keep unset slots."""
    slots = np.full((len(sets), SLOTS), UNSET)
    shingles = np.concatenate([*sets, np.empty(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for at in range(0, len(shingles), RANKED_AT_ONCE):
        lower_slots(slots, shingles[at : at + RANKED_AT_ONCE], owner[at : at + RANKED_AT_ONCE])
    return slots


def band_hashes(slots: np.ndarray) -> np.ndarray:
    """One number per band of each signature; it also depends on the band's place."""
    bands = slots[:, : BANDS * BAND].reshape(-1, BANDS, BAND)
    found = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for row in range(BAND):
        found = mixed(found ^ bands[:, :, row], row)
    return found.view(np.int64)


def set_name(shingles: np.ndarray) -> bytes | None:
    """128-bit hash that stands for a set of shingles; none for the empty set."""
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def signed_documents(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set, bands`` of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(t.as_py(), size) for t in batch["text"]]
            bands = pa.array(band_hashes(signatures(sets)).ravel())
            ends = pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32())
            columns = [
                batch["doc_id"].cast(pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_name(s) for s in sets], pa.binary()),
                pa.ListArray.from_arrays(ends, bands),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sign, SIGNED)


def full_sets(docs: DataFrame, sets: DataFrame, size: int) -> DataFrame:
    """``id, n_shingles, shingles`` of ``sets`` (id, set, first_id), read from the texts again."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_hashes(t.as_py(), size) for t in batch["text"]]
            columns = [
                pa.array([set_name(s) for s in found], pa.binary()),
                pa.array([len(s) for s in found], pa.int64()),
                pa.array([s.tobytes() for s in found], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["set", "n_shingles", "shingles"])

    # A short list of documents goes to the texts; only for a long one the texts are shuffled.
    holders = bounded_broadcast(sets.select(F.col("first_id").alias("holder")).distinct(), HOLDERS_SENT)
    texts = docs.select("doc_id", "text").join(holders, F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi")
    found = texts.select("text").mapInArrow(read, "set binary, n_shingles long, shingles binary")
    return found.join(sets.select("id", "set"), "set").drop("set").dropDuplicates(["id"])


def compare_blocks(similarity: float):
    """For a block of asking sets and a block of members: links to each group that is similar enough."""

    def unpacked(side: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in side["shingles"]]
        return np.concatenate(sets), np.array([len(s) for s in sets])

    def compare(asks: pa.Table, members: pa.Table) -> pa.Table:
        links: list[tuple[int, int]] = []
        if len(asks) and len(members):
            shingles, sizes = unpacked(members)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.argsort(shingles, kind="stable")
            shingles, owner = shingles[order], owner[order]
            theirs, own = members["group"].to_numpy(), asks["group"].to_numpy()
            wanted, lengths = unpacked(asks)
            first, last = np.searchsorted(shingles, wanted), np.searchsorted(shingles, wanted, "right")
            for i, end in enumerate(np.cumsum(lengths)):
                runs = [owner[a:b] for a, b in zip(first[end - lengths[i] : end], last[end - lengths[i] : end]) if a < b]
                if not runs:
                    continue
                common = np.bincount(np.concatenate(runs), minlength=len(sizes))
                near = common >= similarity * (lengths[i] + sizes - common) - 1e-9
                hits = np.flatnonzero(near & (theirs != own[i]))
                links += [(i, j) for j in hits[np.unique(theirs[hits], return_index=True)[1]]]
        a, b = zip(*links) if links else ((), ())
        take = lambda side, rows: side["id"].take(pa.array(rows, pa.int64()))
        return pa.table([take(asks, a), take(members, b)], ["a", "b"])

    return compare


def similar_links(asks: DataFrame, members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` between asking sets and members of the same family.

    Both sides have ``family, id, group``.  A family is cut into blocks by the
    number of its shingles, and each asking block meets each block of members.  Sets of
    one group are not compared, and a set is linked to one member of each other group.
    """
    sizes = sets.select("id", "n_shingles")
    blocks = lambda side, name: side.join(sizes, "id").groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / COMPARED_AT_ONCE).cast("int").alias(name)
    )
    counts = blocks(asks, "asking").join(blocks(members, "asked"), "family")

    keys = ["family", "asking", "asked"]

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (
            side.join(counts, "family")
            .withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
            .join(sets, "id")
            # New names for the columns: both sides may come from one table.
            .select(*[F.col(c).alias(c) for c in (*keys, "id", "group", "shingles")])
        )

    grouped = dealt(asks, "asking", "asked").groupBy(*keys).cogroup(dealt(members, "asked", "asking").groupBy(*keys))
    return grouped.applyInArrow(compare_blocks(similarity), "a long, b long")


def set_links(docs: DataFrame, sets: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links ``a, b`` between the distinct ``sets`` (id, set, first_id, bands), from both steps."""
    met = sets.select("id", F.explode("bands").alias("bucket"))
    buckets = met.groupBy("bucket").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("n"))
    met = staged(met.join(buckets.where("n > 1"), "bucket"), "buckets")
    wanted = sets.select("id", "set", "first_id").join(met.select("id").distinct(), "id", "left_semi")
    full = staged(full_sets(docs, staged(wanted, "wanted"), size), "sets")

    stars = staged(met.select(F.col("leader").alias("family"), "id", F.col("id").alias("group")).distinct(), "stars")
    first = staged(similar_links(stars.where("id = family"), stars.where("id <> family"), full, similarity), "links")

    grouped = connected_components(first).withColumnRenamed("node", "id")
    crowded = met.where("n > 2").join(grouped, "id", "left").withColumn("group", F.coalesce("root", "id"))
    shares = crowded.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("share"))
    largest = shares.groupBy("bucket").agg(
        F.max(F.struct("share", "group"))["group"].alias("family"), F.count(F.lit(1)).alias("groups")
    )
    families = staged(
        crowded.join(largest.where("groups > 1"), "bucket").select("family", "id", "group").distinct(), "families"
    )
    return first.union(similar_links(families.where("group <> family"), families, full, similarity))


def near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """The near-duplicate group of every row of ``docs``.

    Returns ``doc_id, n_shingles, component_id``.  A text's set holds its distinct
    shingles of ``size`` words with A-Z in lower case; a shorter text is one shingle.
    Texts are linked if their sets have at least ``similarity`` of their union in
    common.  component_id is the smallest doc_id reachable over links.  A null text, or
    one without words, has an empty set and is linked with nothing.  Rows that repeat a
    doc_id are judged by their own texts; one without doc_id can be linked, and
    component_id is null only where no document of the group has an id.  Other columns
    are not read.

    Two texts at a similarity of 0.8 miss each other in all 31 bands once in ten million
    pairs, more similar ones far less often.
    """
    signed = staged(signed_documents(docs, size), "signatures")
    sets = staged(
        signed.where("n_shingles > 0")
        .groupBy("set")
        .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
        .withColumn("id", F.monotonically_increasing_id()),
        "distinct_sets",
    )
    members = connected_components(set_links(docs, sets, size, similarity)).withColumnRenamed("node", "id")
    rooted = sets.select("id", "set", "first_id").join(members, "id", "left").withColumn("root", F.coalesce("root", "id"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("set", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return signed.join(groups, "set", "left").select("doc_id", "n_shingles", component.alias("component_id"))
