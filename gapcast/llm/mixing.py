"""Mixing sources to target weights by balanced sampling (the cube method).

Each source gets a target number of words.  A document is taken as often as its
source's target asks for on average; the fractional part of that number is its
probability of one more copy.  The cube method moves these probabilities inside
the null space of two constraints, the number of documents and the number of
words, until nearly all are 0 or 1, so both totals stay exact.  Blocks of
documents are settled in parallel; each leaves a few open documents, which form
the blocks of the next level until one small block per source remains.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcast.llm.text import staged, whole_row, word_count

SOURCE_LIMIT = 100_000
BLOCK_DOCUMENTS = 5_000
LANDING_DOCUMENTS = 14
EDGE = 1e-9

# Ids travel as text, because a column of whole numbers with nulls turns into floats.
UNIT_SCHEMA = "doc_id string, size long, source_no int, copies int, chance double"


def source_targets(
    sizes: dict[str | None, int], weights: tuple[float, ...], share: float, limit: float
) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, have the given weights in turn.
    They divide ``share`` times all words; no source gives more than ``limit``
    times its own, and what it cannot give is divided anew among the others.
    """
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left = share * sum(sizes.values())
    targets: dict[str | None, float] = {}
    open_sources = [s for s in names]
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if unit * weight[s] > limit * sizes[s]]
        if not full:
            targets |= {s: unit * weight[s] for s in open_sources}
            break
        targets |= {s: limit * sizes[s] for s in full}
        left -= sum(limit * sizes[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def flight(sizes: list[int], chances: list[float], rng: random.Random) -> list[float]:
    """Move chances to 0 or 1 while their sum and their sum of words stay the same.

    At most two chances stay between 0 and 1.
    """
    chances = list(chances)
    waiting = iter([i for i, p in enumerate(chances) if EDGE < p < 1 - EDGE])
    active: list[int] = []
    while True:
        while len(active) < 3 and (i := next(waiting, None)) is not None:
            active.append(i)
        if len(active) == 3:
            a, b, c = (sizes[i] for i in active)
            step = (b - c, c - a, a - b)
            if not any(step):
                step = (1, -1, 0)
        elif len(active) == 2 and sizes[active[0]] == sizes[active[1]]:
            step = (1, -1)
        else:
            return chances
        moves = [(i, s) for i, s in zip(active, step) if s]
        up = min((1 - chances[i]) / s if s > 0 else chances[i] / -s for i, s in moves)
        down = min(chances[i] / s if s > 0 else (1 - chances[i]) / -s for i, s in moves)
        length = up if rng.random() * (up + down) < down else -down
        for i, s in moves:
            p = chances[i] + length * s
            chances[i] = 0.0 if p < EDGE else 1.0 if p > 1 - EDGE else p
        active = [i for i in active if 0 < chances[i] < 1]


def land(sizes: list[int], chances: list[float]) -> list[float]:
    """Round the last open chances so that words and documents come closest to what is expected."""
    settled = np.array(chances)
    still_open = np.flatnonzero((settled > 0) & (settled < 1))
    picks = np.arange(1 << len(still_open))[:, None] >> np.arange(len(still_open)) & 1
    gaps = picks - settled[still_open]
    settled[still_open] = picks[np.argmin(np.abs(gaps @ np.array(sizes)[still_open]) + np.abs(gaps.sum(1)))]
    return settled.tolist()


def settle(block: pd.DataFrame, last: bool, seed: int) -> pd.DataFrame:
    """One block of one source; the last block is also landed.

    Some documents of all sizes stay open in every block and wait for the
    landing, so that their words can even out what the others leave.
    """
    block = block.sort_values(["size", "doc_id", "chance"], ascending=False, kind="stable")
    sizes, chances = block["size"].tolist(), block["chance"].tolist()
    rng = random.Random(f"{seed} {len(sizes)} {sum(sizes)}")
    waiting = set(np.linspace(0, len(sizes) - 1, LANDING_DOCUMENTS).astype(int))
    flying = [i for i in range(len(sizes)) if i not in waiting]
    for i, p in zip(flying, flight([sizes[i] for i in flying], [chances[i] for i in flying], rng)):
        chances[i] = p
    if last:
        chances = land(sizes, chances)
    return block.assign(chance=chances)[["doc_id", "size", "source_no", "copies", "chance"]]


def sample_units(units: DataFrame, seed: int) -> DataFrame:
    """``units`` with every chance settled to 0 or 1."""
    done = units.where("chance = 0")
    waiting = units.where("chance > 0")
    while True:
        counts = {r[0]: r[1] for r in waiting.groupBy("source_no").count().collect()}
        if not counts:
            return done
        last = max(counts.values()) <= BLOCK_DOCUMENTS

        def settle_block(rows: pd.DataFrame) -> pd.DataFrame:
            return settle(rows, last, seed)

        # One row per source, whose number is bounded.
        rows = [(source, -(-n // BLOCK_DOCUMENTS)) for source, n in counts.items()]
        blocks = units.sparkSession.createDataFrame(rows, "source_no int, blocks long")
        block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("blocks"))
        flown = staged(
            waiting.join(F.broadcast(blocks), "source_no").groupBy("source_no", (F.lit(0) if last else block).alias("block")).applyInPandas(
                settle_block, UNIT_SCHEMA
            ),
            "mixing",
        )
        is_open = F.col("chance").between(EDGE, 1 - EDGE)
        done = done.union(flown.where(~is_open))
        if last:
            return done
        waiting = flown.where(is_open)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    limit: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    Returns ``doc_id, size, source_size, target, copies, taken``: the words of
    the document, of its source, the source's target, and the copies and words
    taken.  A null text has no words, documents without source form a source of
    their own, and a source without words has the target 0 and gives nothing.
    Rows that repeat a doc_id are drawn one by one.  The same table gives the
    same mix.  Other columns are not read.  One row per source is held on the
    driver; more than 100,000 sources raise an error.
    """
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).limit(SOURCE_LIMIT + 1).collect()
    if len(totals) > SOURCE_LIMIT:
        raise ValueError(f"more than {SOURCE_LIMIT} sources; group them before mixing")
    sizes = {r["source"]: r["size"] for r in totals}
    targets = source_targets(sizes, weights, share, limit)
    plan = [
        (no, source, sizes[source], float(target), target / sizes[source] if sizes[source] else 0.0)
        for no, (source, target) in enumerate(targets.items())
    ]
    sources = F.broadcast(
        docs.sparkSession.createDataFrame(
            plan, "source_no int, source_name string, source_size long, target double, rate double"
        )
    )
    copies = F.floor("rate").cast("int")
    units = sized.join(sources, sized["source"].eqNullSafe(sources["source_name"])).select(
        F.col("doc_id").cast("string"), "size", "source_no", copies.alias("copies"), (F.col("rate") - copies).alias("chance")
    )
    copies = F.col("copies") + F.round("chance").cast("int")
    return (
        sample_units(units, seed)
        .join(sources, "source_no")
        .select(F.col("doc_id").cast("long"), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as mixed: each row as often as ``mix_sources`` takes it.

    All columns are returned as they are.  Rows that repeat a doc_id count as
    one document, taken as often as the first of them; rows without doc_id stay
    once.
    """
    taken = (
        mix_sources(docs, **options)
        .where("doc_id is not null")
        .groupBy(F.col("doc_id").alias("mixed_document"))
        .agg(F.min("copies").alias("mixed_copies"))
    )
    joined = docs.join(taken, docs["doc_id"] == taken["mixed_document"], "left")
    times = F.coalesce(taken["mixed_copies"], F.lit(1))
    return joined.select(F.explode(F.array_repeat(whole_row(docs), times)).alias("row")).select("row.*")
