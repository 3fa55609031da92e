"""The random forest: feature order, label dictionary and trees in one model.

The model holds a ``PipelineModel`` with the ``VectorAssembler`` (so the feature
order is saved with it) and the ``StringIndexer`` (the label dictionary, codes in
ascending label order), and a table with the trees.  Saving and loading the model
moves all of them together.

Forest settings follow the gap model: 100 trees, seed 42, Gini impurity,
bootstrap samples, a fixed number of candidate features per split, no class
weights, and no limit to the depth.  Trees this deep grow with their rows, so
they are never held on Spark's driver: a task grows a few of them from the same rows,
each is kept as a row of Parquet, and joined to the rows that it is to score.  Where there are too
many rows for one task, Spark's own forest makes the first splits of every tree,
and each of its leaves is grown on by itself.

A fit repeats for a seed: a row is drawn for a tree by a hash of its values, and the
first splits learn from rows laid out deterministically.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import exp, factorial
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcast.ml.trees import Tree, grow, votes_for
from gapcast.session import work_dir

TREES = 100
SEED = 42
FEATURES_PER_SPLIT = 3

# Training rows of one partition during fit, and the fewest partitions.
PARTITION_ROWS = 250_000
LEAST_PARTITIONS = 8

# Most training rows from which one task grows a whole tree.
TREE_ROWS = 500_000

# Whole trees that one task grows, or scores with, from a single copy of the rows.
TREES_TOGETHER = 4

FEATURES_COL = "features"
LABEL_COL = "label"

TREE_TABLE = "tree int, leaf int, feature array<int>, threshold array<double>, child array<int>, votes array<bigint>"


@dataclass
class ForestModel:
    """Feature order, labels and first splits in ``stages``; the rows of ``trees`` are the rest of every tree."""

    stages: PipelineModel
    trees: DataFrame
    tree_count: int


def forest_pipeline(
    feature_cols: list[str],
    label_col: str,
    trees: int = TREES,
    seed: int = SEED,
    features_per_split: int = FEATURES_PER_SPLIT,
    least_rows: int | None = None,
) -> Pipeline:
    """Assembler and label dictionary, and with ``least_rows`` the first splits.

    These leave at least that many rows on either side.
    """
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol=FEATURES_COL,
                                handleInvalid="error")
    indexer = StringIndexer(inputCol=label_col, outputCol=LABEL_COL,
                            stringOrderType="alphabetAsc", handleInvalid="error")
    if least_rows is None:
        return Pipeline(stages=[assembler, indexer])
    first_splits = RandomForestClassifier(
        featuresCol=FEATURES_COL,
        labelCol=LABEL_COL,
        leafCol="leaves",
        numTrees=trees,
        seed=seed,
        impurity="gini",
        bootstrap=True,
        subsamplingRate=1.0,
        featureSubsetStrategy=str(features_per_split),
        maxDepth=30,
        minInstancesPerNode=least_rows,
    )
    return Pipeline(stages=[assembler, indexer, first_splits])


def deterministic_layout(rows: DataFrame, order: list[str], partitions: int) -> DataFrame:
    """Rows hash-partitioned on ``order`` into a given count and sorted within partitions."""
    return rows.repartition(partitions, *order).sortWithinPartitions(*order)


# A bootstrap sample of many rows has a row 0, 1, 2 and so on times, once on average: as often
# as the limits that a random number below DRAWS reaches.
DRAWS = 1 << 30
DRAW_LIMITS = np.cumsum([exp(-1) / factorial(k) for k in range(10)]) * DRAWS


def draw(row: Column, tree: Column) -> Column:
    """The random number that says how often ``tree`` has ``row``."""
    return F.pmod(F.xxhash64(row, tree), F.lit(DRAWS)).cast("int")


def trees_together(stages: PipelineModel) -> int:
    """How many trees share a copy of a row: after first splits every tree has its own leaf for it."""
    return 1 if len(stages.stages) > 2 else TREES_TOGETHER


def with_leaves(points: DataFrame, stages: PipelineModel, trees: int) -> DataFrame:
    """``points`` once for every group of trees that share rows.

    ``tree`` is the first tree of the group and ``leaf`` the one that the first splits lead to.
    """
    together = trees_together(stages)
    if together == 1:
        points = stages.stages[2].transform(points.withColumn(FEATURES_COL, array_to_vector("point")))
        leaves = vector_to_array("leaves").cast("array<int>")
    else:
        leaves = F.array_repeat(F.lit(0), -(-trees // together))
    kept = [c for c in points.columns if c in ("point", "row", LABEL_COL)]
    return points.select(*kept, F.posexplode(leaves).alias("tree", "leaf")).withColumn("tree", F.col("tree") * together)


def points_of(table: pa.Table) -> np.ndarray:
    """The column ``point`` as a matrix."""
    return table["point"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def fit_forest(rows: DataFrame, feature_cols: list[str], label_col: str, order: list[str], trees: int = TREES,
               seed: int = SEED, features_per_split: int = FEATURES_PER_SPLIT, tree_rows: int = TREE_ROWS,
               path: str | None = None) -> ForestModel:
    """Fit a forest on all ``rows``.

    ``order`` names the columns that tell rows apart; rows alike in them are drawn together.
    With ``path``, a new folder, the model is saved there as it is made.
    """
    spark = rows.sparkSession
    rows = rows.select(*dict.fromkeys([*order, *feature_cols, label_col]))
    n = rows.count()
    least_rows = tree_rows // 4 if n > tree_rows else None
    pipeline = forest_pipeline(feature_cols, label_col, trees, seed, features_per_split, least_rows)
    laid_out = deterministic_layout(rows, order, max(LEAST_PARTITIONS, -(-n // PARTITION_ROWS))) if least_rows else rows
    model = pipeline.fit(laid_out)
    classes = len(model.stages[1].labels)

    together = trees_together(model)

    def grown(table: pa.Table) -> pa.Table:
        first, leaf = table["tree"][0].as_py(), table["leaf"][0].as_py()
        points, label = points_of(table), table["label"].to_numpy().astype(int)
        made = []
        for tree in range(first, min(first + together, trees)):
            weight = np.searchsorted(DRAW_LIMITS, table[f"draw_{tree - first}"].to_numpy(), side="right")
            has = weight > 0
            if has.any():
                rng = np.random.default_rng([seed, tree, leaf])
                found = grow(points[has], label[has], weight[has], classes, features_per_split, rng)
                made.append((tree, leaf, *(values.ravel() for values in found)))
        kinds = (pa.int32(), pa.int32(), *map(pa.list_, (pa.int32(), pa.float64(), pa.int32(), pa.int64())))
        columns = zip(*made) if made else [[]] * len(kinds)
        return pa.table({name: pa.array(list(c), kind) for name, c, kind in zip(("tree", "leaf", *Tree._fields), columns, kinds)})

    coded = PipelineModel(model.stages[:2]).transform(rows)
    points = coded.select(vector_to_array(FEATURES_COL).alias("point"), LABEL_COL, F.xxhash64(F.lit(seed), *order).alias("row"))
    draws = [draw(F.col("row"), F.col("tree") + k).alias(f"draw_{k}") for k in range(together)]
    drawn = (
        with_leaves(points, model, trees)
        .select("tree", "leaf", "point", LABEL_COL, *draws)
        .where(reduce(or_, [F.col(f"draw_{k}") >= F.lit(float(DRAW_LIMITS[0])) for k in range(together)]))
    )
    if path:
        model.save(path)
    else:
        path = work_dir(spark, "forest")
    partitions = max(LEAST_PARTITIONS, -(-n * trees // PARTITION_ROWS))
    grown_trees = drawn.repartition(partitions, "tree", "leaf").groupBy("tree", "leaf").applyInArrow(grown, TREE_TABLE)
    grown_trees.write.parquet(f"{path}/trees")
    return ForestModel(model, spark.read.schema(TREE_TABLE).parquet(f"{path}/trees"), trees)


def model_labels(model: ForestModel) -> list[str]:
    """The model's classes in code order."""
    return list(model.stages.stages[1].labels)


def model_features(model: ForestModel) -> list[str]:
    return list(model.stages.stages[0].getInputCols())


def save_model(model: ForestModel, path: str) -> None:
    model.stages.write().overwrite().save(path)
    model.trees.write.parquet(f"{path}/trees")


def load_model(path: str) -> ForestModel:
    stages = PipelineModel.load(path)
    trees = SparkSession.active().read.parquet(f"{path}/trees")
    return ForestModel(stages, trees, trees.agg(F.max("tree")).first()[0] + 1)


def score(model: ForestModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``probs`` (array, code order), ``pred_code`` and ``pred_label``.

    Rows with the same feature values meet the trees once.  The prediction is the
    most probable class, the lowest code on ties.
    """
    labels = model_labels(model)
    votes = [f"votes_{code}" for code in range(len(labels))]

    def voted(points: pa.Table, trees: pa.Table) -> pa.Table:
        found = np.zeros((points.num_rows if trees.num_rows else 0, len(votes)), dtype=np.int64)
        if len(found):
            x = points_of(points)
            for parts in zip(*(trees[name] for name in Tree._fields)):
                tree = Tree(*(part.values.to_numpy() for part in parts))
                found = found + votes_for(tree._replace(votes=tree.votes.reshape(-1, len(votes))), x)
        point = points["point"].slice(0, len(found)).cast(pa.list_(pa.float64()))
        return pa.table({"point": point} | {name: pa.array(v) for name, v in zip(votes, found.T)})

    pointed = model.stages.stages[0].transform(rows).select(*rows.columns, vector_to_array(FEATURES_COL).alias("point"))
    total = sum((F.sum(v) for v in votes), F.lit(0))
    shares = (
        with_leaves(pointed.select("point").distinct(), model.stages, model.tree_count)
        .groupBy("tree", "leaf")
        .cogroup(model.trees.withColumn("tree", F.col("tree") - F.col("tree") % trees_together(model.stages)).groupBy("tree", "leaf"))
        .applyInArrow(voted, ", ".join(["point array<double>", *(f"{v} bigint" for v in votes)]))
        .groupBy("point")
        .agg(F.array(*[F.sum(v) / total for v in votes]).alias("probs"))
    )
    code = (F.array_position("probs", F.array_max("probs")) - 1).cast("int")
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), code + 1)
    return pointed.join(shares, "point").select(*rows.columns, "probs", code.alias("pred_code"), label.alias("pred_label"))


def probability_columns(labels: list[str], wanted: list[str], prefix: str = "PROB_") -> list:
    """One column per wanted class from ``probs``; a class the model lacks gets 0.0."""
    cols = []
    for w in wanted:
        if w in labels:
            cols.append(F.col("probs")[labels.index(w)].alias(prefix + w))
        else:
            cols.append(F.lit(0.0).alias(prefix + w))
    return cols
