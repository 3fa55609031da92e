"""Exact search for the vectors with the largest inner products.

Candidates are processed from the longest to the shortest, so that good scores
are known early.  A rotation moves most of their length into the first
dimensions; the product of these plus the product of the remaining lengths is
never below the full inner product (Cauchy-Schwarz), and a pair whose bound stays
under the query's k-th best score is skipped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapcast.llm.text import staged

BLOCK_VECTORS = 8_192
CHUNK_VECTORS = 1_024
LEADING_SHARE = 4
ROUNDING = 1e-9

HIT_SCHEMA = "query_id long, vec_id long, score double"


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    infinite = F.lit(float("inf"))
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != infinite)), F.lit(False)
    )


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def search_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """Pairs of a block that may be among their query's ``k`` best, all true ones included.

    ``queries`` has ``vec_id, vector, least``, where ``least`` is a score that
    ``k`` other candidates are known to reach.
    """
    nothing = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    if not len(queries) or not len(candidates):
        return nothing
    width = max(map(len, [*queries["vector"], *candidates["vector"]]))
    wanted, given = matrix(queries["vector"], width), matrix(candidates["vector"], width)
    query_ids, ids = queries["vec_id"].to_numpy(np.int64), candidates["vec_id"].to_numpy(np.int64)
    order = np.lexsort((ids, -np.linalg.norm(given, axis=1)))
    given, ids = given[order], ids[order]

    _, axes = np.linalg.eigh(given.T @ given)
    turned_wanted, turned_given = wanted @ axes[:, ::-1], given @ axes[:, ::-1]
    lead = max(1, width // LEADING_SHARE)
    lengths, wanted_lengths = np.linalg.norm(given, axis=1), np.linalg.norm(wanted, axis=1)
    rest, wanted_rest = np.linalg.norm(turned_given[:, lead:], axis=1), np.linalg.norm(turned_wanted[:, lead:], axis=1)

    least = queries["least"].to_numpy(np.float64).copy()
    found = [nothing]
    for at in range(0, len(ids), CHUNK_VECTORS):
        chunk = slice(at, at + CHUNK_VECTORS)
        slack = ROUNDING * wanted_lengths * lengths[at]
        near = np.flatnonzero(wanted_lengths * lengths[at] + slack >= least)
        if not len(near):
            break
        bound = turned_wanted[near, :lead] @ turned_given[chunk, :lead].T + np.outer(wanted_rest[near], rest[chunk])
        possible = bound + slack[near, None] >= least[near, None]
        columns = np.flatnonzero(possible.any(0))
        if not len(columns):
            continue
        scores = wanted[near] @ given[chunk][columns].T
        scores[~possible[:, columns] | (query_ids[near, None] == ids[chunk][columns])] = -np.inf
        if len(columns) >= k:
            least[near] = np.maximum(least[near], np.partition(scores, -k, axis=1)[:, -k])
        row, column = np.nonzero((scores >= least[near, None]) & (scores > -np.inf))
        found.append(
            pd.DataFrame(
                {"query_id": query_ids[near][row], "vec_id": ids[chunk][columns][column], "score": scores[row, column]}
            )
        )
    hits = pd.concat(found[1:] or found)
    return hits.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)


def search_blocks(queries: DataFrame, candidates: DataFrame, k: int, size: int) -> DataFrame:
    """``search_block`` for every block of queries with every block of candidates.

    Both are dealt into blocks of about ``size`` vectors, so a task holds two
    blocks at any table size.
    """
    query_blocks = queries.count() // size + 1
    candidate_blocks = candidates.count() // size + 1
    own = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    left = queries.withColumn("query_block", own(query_blocks)).withColumn("block", every(candidate_blocks))
    right = candidates.withColumn("block", own(candidate_blocks)).withColumn("query_block", every(query_blocks))
    return (
        left.groupBy("query_block", "block")
        .cogroup(right.groupBy("query_block", "block"))
        .applyInPandas(lambda q, c: search_block(q, c, k), HIT_SCHEMA)
    )


def best_matches(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_size: int = BLOCK_VECTORS
) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Both tables have ``vec_id`` and ``vector`` (array of double).  Returns
    ``query_id, rank, vec_id, score``; ties go to the smaller vec_id, and fewer
    candidates than ``k`` are all returned.  A vector is no match for queries of
    its own id.  Null vectors and vectors with null or non-finite components, and
    rows without id, take no part; shorter vectors count as filled up with
    zeros.  Scores of whole-number components are exact below 2^53.

    The longest candidates are searched first: their k-th best score for a query
    is the bar that all other blocks start from.
    """
    usable = is_complete(F.col("vector")) & F.col("vec_id").isNotNull()
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    queries = staged(queries.where(usable).select("vec_id", "vector"), "queries")
    candidates = staged(candidates.where(usable).select("vec_id", "vector", length.alias("length")), "candidates")
    longest = staged(candidates.orderBy(F.desc("length"), "vec_id").limit(block_size), "longest")
    first = staged(
        best_matches(
            search_blocks(queries.withColumn("least", F.lit(float("-inf"))), longest.drop("length"), k, block_size), k
        ),
        "first_matches",
    )
    bars = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    barred = queries.join(bars, "vec_id", "left").fillna(float("-inf"), "least")
    others = candidates.join(longest.select("vec_id"), "vec_id", "left_anti").drop("length")
    hits = first.drop("rank").unionByName(search_blocks(staged(barred, "queries"), staged(others, "candidates"), k, block_size))
    return best_matches(hits, k).select("query_id", "rank", "vec_id", "score")
