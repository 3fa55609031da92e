"""Approximate aggregates for sizing filters and coverage at scale.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``) and
distinct counts HyperLogLog++ (``approx_count_distinct``).  Both are partial
aggregates: each task builds a small sketch of bounded size and only the
sketches are shuffled, so a hot group costs one sketch per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketch accuracy of percentile_approx: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01


def approx_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: tuple[float, ...],
    count_name: str = "n",
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """One row per key group and probability: exact value count and a sketch quantile.

    Null values are left out; a group without values gives no rows.  Each
    returned quantile is one of the group's values.
    """
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    grouped = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.col(value)).alias(count_name),
            F.percentile_approx(value, probs_col, accuracy).alias("_q"),
        )
    )
    return grouped.select(
        *keys,
        F.col(count_name),
        F.posexplode("_q").alias("_i", "value"),
    ).select(
        *keys,
        F.element_at(probs_col, F.col("_i") + 1).alias("p"),
        count_name,
        "value",
    )


def approx_distinct(cols: list[str], rsd: float = DISTINCT_RSD) -> Column:
    """Sketch count of distinct value combinations, a NULL field counting as a value."""
    key = F.struct(*[F.col(c) for c in cols]) if len(cols) > 1 else F.col(cols[0])
    return F.approx_count_distinct(key, rsd)


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys whose share of all rows is at least ``min_share``, with that share.

    Counts per key are exact partial aggregates (a hot key is pre-counted in
    every task); the total comes from the per-key table, whose size is the
    number of distinct keys, not the number of rows.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    # One-row total, joined to every key on a constant: a broadcast of one row.
    total = counts.agg(F.sum("_n").alias("_total")).withColumn("_one", F.lit(1))
    return (
        counts.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .withColumn("est_share", F.col("_n") / F.col("_total"))
        .where(F.col("est_share") >= F.lit(min_share))
        .select(key, "est_share")
    )
