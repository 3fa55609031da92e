"""How far a month's values lie from all earlier ones (Kolmogorov-Smirnov distance).

Equal values are counted before anything is sorted.  Each feature's values are then
cut into ranges, and the running counts of a range start from the totals of the
ranges below it, so no task has to sort all values of a feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 128


def monthly_drift(rows: DataFrame, features: list[str]) -> DataFrame:
    """``month, feature, rows, earlier_rows, drift`` of every month but the first.

    ``rows`` has ``DATE`` and the features, without nulls, and is read more than
    once.  Every count is repeated for each later month, so the work grows with
    the months of history.
    """
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    counted = (
        rows.select(F.trunc("DATE", "month").alias("seen"), F.inline(cells))
        .groupBy("feature", "seen", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    months = [r[0] for r in rows.select(F.trunc("DATE", "month")).distinct().collect()]
    steps = F.array(*[F.lit(i / RANGES) for i in range(1, RANGES)])
    cuts = counted.groupBy("feature").agg(F.percentile_approx("value", steps).alias("cuts"))
    compared = (
        counted.join(F.broadcast(cuts), "feature")
        .withColumn("range", F.size(F.filter("cuts", lambda c: c < F.col("value"))))
        .withColumn("month", F.explode(F.array(*map(F.lit, months)).cast("array<date>")))
        .where(F.col("month") >= F.col("seen"))
    )
    is_own = F.col("seen") == F.col("month")
    own, earlier = (F.sum(F.when(c, F.col("n")).otherwise(0)) for c in (is_own, ~is_own))
    keys = ["feature", "month", "range"]
    points = compared.groupBy(*keys, "value").agg(own.alias("own"), earlier.alias("earlier"))

    everything = Window.partitionBy("feature", "month")
    below = everything.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = compared.groupBy(*keys).agg(own.alias("own"), earlier.alias("earlier")).select(
        *keys,
        *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in ("own", "earlier")],
        F.sum("own").over(everything).alias("rows"),
        F.sum("earlier").over(everything).alias("earlier_rows"),
    ).where("rows > 0 and earlier_rows > 0")

    so_far = Window.partitionBy(*keys).orderBy("value")
    share = lambda c, total: (F.col(f"{c}_below") + F.col(f"{c}_so_far")) / F.col(total)
    return (
        points.select(*keys, *[F.sum(c).over(so_far).alias(f"{c}_so_far") for c in ("own", "earlier")])
        .join(totals, keys)
        .groupBy("month", "feature", "rows", "earlier_rows")
        .agg(F.max(F.abs(share("own", "rows") - share("earlier", "earlier_rows"))).alias("drift"))
    )
