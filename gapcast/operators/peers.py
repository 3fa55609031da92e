"""Symbols whose overnight gaps move together.

Every pair of symbols has its own set of shared sessions.  The sums behind all
correlations of two blocks of symbols are a few matrix products, so blocks of
symbols meet in Arrow tasks; a table of every pair and session never exists.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PEERS = 5
LEAST_SHARED_SESSIONS = 20

# Symbols of one block; a task holds two blocks' sessions.
BLOCK_SYMBOLS = 500

PEER_SCHEMA = "SYMBOL string, peer string, days bigint, correlation double"


def _series(rows: pd.DataFrame, dates: pd.Index) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Symbols in ascending order, with their gaps (0 where there is none) and a mask of their sessions."""
    symbols = sorted(rows["SYMBOL"].unique())
    at = dates.get_indexer(rows["DATE"]), pd.Index(symbols).get_indexer(rows["SYMBOL"])
    gaps, known = np.zeros((2, len(dates), len(symbols)))
    gaps[at], known[at] = rows["gap"], 1
    return symbols, gaps, known


def _closest(rows: pd.DataFrame, others: pd.DataFrame, peers: int, least: int) -> pd.DataFrame:
    """For each symbol of ``rows`` its closest symbols among ``others``."""
    dates = pd.Index(pd.concat([rows["DATE"], others["DATE"]]).unique())
    symbols, x, has_x = _series(rows, dates)
    candidates, y, has_y = _series(others, dates)
    # Gaps are whole hundredths, so these sums and the test for a constant side are exact.
    whole = lambda a, b: np.rint(a.T @ b).astype(np.int64)
    days, sum_x, sum_y = whole(has_x, has_y), whole(x, has_y), whole(has_x, y)
    spread_x = days * whole(x * x, has_y) - sum_x * sum_x
    spread_y = days * whole(has_x, y * y) - sum_y * sum_y
    together = days * whole(x, y) - sum_x * sum_y
    found = []
    for i, symbol in enumerate(symbols):
        usable = (days[i] >= least) & (spread_x[i] > 0) & (spread_y[i] > 0)
        usable &= np.array([c != symbol for c in candidates])
        js = np.flatnonzero(usable)
        r = together[i, js] / np.sqrt(spread_x[i, js].astype(float) * spread_y[i, js])
        r = np.clip(r, -1, 1)
        for k in np.argsort(-np.round(r, 9), kind="stable")[:peers]:
            found.append((symbol, candidates[js[k]], days[i, js[k]], r[k]))
    return pd.DataFrame(found, columns=["SYMBOL", "peer", "days", "correlation"])


def gap_peers(gaps: DataFrame, symbols: int, peers: int = PEERS, least: int = LEAST_SHARED_SESSIONS,
              block: int = BLOCK_SYMBOLS) -> DataFrame:
    """For each symbol the ``peers`` others with the highest correlation of GAP_PCT.

    ``gaps`` has one row per SYMBOL and DATE with GAP_PCT in two decimals; ``symbols`` is
    about how many symbols it has.  A pair needs ``least`` shared sessions and, on these,
    more than one value on each side.  Correlations are compared to nine decimals, ties
    go to the smaller symbol.  Rows with a null are left out.
    """
    blocks = F.array(*[F.lit(b) for b in range(-(-max(symbols, 1) // block))])
    rows = gaps.dropna(subset=["SYMBOL", "DATE", "GAP_PCT"]).select(
        "SYMBOL", "DATE", F.rint(F.col("GAP_PCT") * 100).alias("gap"), F.pmod(F.xxhash64("SYMBOL"), F.size(blocks)).cast("int").alias("own")
    )
    # Every symbol goes to the pairs (its block, any) and (any, its block).
    one = rows.select("SYMBOL", "DATE", "gap", F.lit(True).alias("first"), F.col("own").alias("a"), F.explode(blocks).alias("b"))
    other = rows.select("SYMBOL", "DATE", "gap", F.lit(False).alias("first"), F.explode(blocks).alias("a"), F.col("own").alias("b"))
    close = one.union(other).groupBy("a", "b").applyInPandas(
        lambda both: _closest(both[both["first"]], both[~both["first"]], peers, least), PEER_SCHEMA
    )
    place = F.row_number().over(Window.partitionBy("SYMBOL").orderBy(F.desc(F.round("correlation", 9)), "peer"))
    return close.select("SYMBOL", place.alias("place"), "peer", "days", "correlation").where(F.col("place") <= peers)
