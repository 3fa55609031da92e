"""The forest learns from all rows, and its trees are a table that Spark's driver never holds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapcast.ml import forest, trees

POINTS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def noise(spark):
    """Made-up rows whose labels follow no rule, so that trees need a leaf for nearly every row."""
    drawn = [(F.pmod(F.xxhash64("id", F.lit(name)), F.lit(1000)) / 10).alias(name) for name in POINTS]
    label = F.when(F.xxhash64("id", F.lit("label")) > 0, "up").otherwise("down")
    return spark.range(4000).select("id", *drawn, label.alias("way")).localCheckpoint()


def test_only_the_first_splits_of_many_rows_reach_the_driver(noise, tmp_path):
    model = forest.fit_forest(noise, POINTS, "way", ["id"], trees=8, tree_rows=800)
    leaves = model.trees.agg(F.sum(F.size(F.filter("feature", lambda f: f < 0)))).first()[0]
    assert model.stages.stages[2].totalNumNodes < 8 * 2 * 4000 / 200 < leaves / 10
    assert {r["tree"] for r in model.trees.select("tree").distinct().collect()} == set(range(8))
    scored = forest.score(model, noise).cache()
    assert scored.count() == 4000 and scored.where("abs(probs[0] + probs[1] - 1) > 1e-9").isEmpty()
    # Unpruned trees know the rows that they have seen.
    assert scored.where("pred_label = way").count() > 3600
    forest.save_model(model, str(tmp_path / "model"))
    assert forest.score(forest.load_model(str(tmp_path / "model")), noise).exceptAll(scored).isEmpty()


def test_a_forest_learns_from_every_row(spark, noise):
    # Each row stands 60 times in the table, so every tree draws most of them.
    copies = noise.limit(50).crossJoin(spark.range(60).withColumnRenamed("id", "copy"))
    model = forest.fit_forest(copies, POINTS, "way", ["id", "copy"], trees=5)
    assert len(model.stages.stages) == 2
    assert forest.score(model, copies).where("pred_label != way").isEmpty()


def test_trees_share_copies_of_the_rows_and_are_saved_as_they_grow(noise, tmp_path):
    path = str(tmp_path / "model")
    model = forest.fit_forest(noise, POINTS, "way", ["id"], trees=10, path=path)
    assert forest.with_leaves(noise.selectExpr("array(a, b, c) as point"), model.stages, 10).count() == 3 * 4000
    assert {r["tree"] for r in model.trees.select("tree").collect()} == set(range(10))
    scored = forest.score(model, noise).cache()
    assert scored.count() == 4000 and scored.where("abs(probs[0] + probs[1] - 1) > 1e-9").isEmpty()
    assert forest.score(forest.load_model(path), noise).exceptAll(scored).isEmpty()


def test_a_tree_cuts_between_values():
    x = np.array([[1.0, 5.0], [2.0, 5.0], [4.0, 5.0], [8.0, 5.0]])
    tree = trees.grow(x, np.array([0, 0, 1, 1]), np.array([1, 2, 1, 3]), 2, 2, np.random.default_rng(1))
    assert tree.feature.tolist() == [0, -1, -1] and tree.threshold[0] == 3.0
    assert (trees.votes_for(tree, np.array([[3.0, 0.0], [3.1, 0.0]])) == np.array([[1, 0], [0, 1]]) * trees.FULL_VOTE).all()
    # Rows that no feature parts share a leaf by weight.
    alike = trees.grow(x[[0, 0]], np.array([0, 1]), np.array([1, 3]), 2, 2, np.random.default_rng(1))
    assert alike.feature.tolist() == [-1] and (alike.votes * 4 == np.array([[1, 3]]) * trees.FULL_VOTE).all()
