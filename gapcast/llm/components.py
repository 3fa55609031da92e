"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcast.llm.text import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to one node of its component.

    ``links`` has the columns ``a`` and ``b`` (long); direction and repetition
    do not matter.  Returns ``node, root``, one row per node that has a link.

    Each round, every node joins the neighbour with the smallest hash and the
    links are redrawn between the joined nodes.  The hashes change per round, so
    long chains shrink by a constant share each time and the number of rounds
    grows with the logarithm of the longest path.
    """
    links = staged(links.where("a <> b").select("a", "b"), "links")
    members = None
    for turn in count():
        if links.isEmpty():
            break
        rank = lambda node: F.struct(F.xxhash64(node, F.lit(turn)).alias("hash"), F.col(node).alias("id"))
        both = links.union(links.select("b", "a"))
        merged = staged(
            both.groupBy("a")
            .agg(F.min(rank("b")).alias("best"))
            .select(F.col("a").alias("node"), F.least(rank("a"), "best")["id"].alias("next")),
            "merged",
        )
        if members is None:
            members = merged.select("node", F.col("next").alias("root"))
        else:
            step = merged.select(F.col("node").alias("root"), "next")
            members = members.join(step, "root", "left").select(
                "node", F.coalesce("next", "root").alias("root")
            )
        members = staged(members, "members")
        for end in ("a", "b"):
            step = merged.select(F.col("node").alias(end), "next")
            links = links.join(step, end).drop(end).withColumnRenamed("next", end)
        links = staged(
            links.where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct(),
            "links",
        )
    if members is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return members
