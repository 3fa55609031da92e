"""Properties of the gap model and the bias model (no SQL states a forest's output)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gapcast.ml import forest
from gapcast.plans import model


@pytest.fixture(scope="module")
def run(spark, sf_small):
    return model.trained_run(spark, sf_small)


def test_report_support_follows_quotas(spark, sf_small, run):
    split = model.stratified_holdout_split(spark, sf_small)
    tests = {r[0]: r[1] for r in split.where("is_test").groupBy("GAP_LABEL").count().collect()}
    report = {r.label: r for r in model.gap_model_training(spark, sf_small).collect()}
    assert {k: v.support for k, v in report.items()} == tests
    for r in report.values():
        assert 0 <= r.precision <= 1 and 0 <= r.recall <= 1 and 0 <= r.f1 <= 1
    conf = model.holdout_confusion_matrix(spark, sf_small).collect()
    assert sum(r.n for r in conf) == sum(tests.values())
    assert len(conf) == len(report) ** 2


def test_saved_model_keeps_features_and_labels(run):
    loaded = forest.load_model(run["model_path"])
    assert forest.model_features(loaded) == model.MODEL_FEATURES
    assert forest.model_labels(loaded) == sorted(forest.model_labels(loaded))


def test_probabilities_sum_to_one_and_label_is_argmax(spark, sf_small, run):
    hist = model.gap_forecast_history(spark, sf_small)
    for r in hist.collect():
        probs = {"GAP_UP": r.PROB_GAP_UP, "GAP_DOWN": r.PROB_GAP_DOWN, "FLAT": r.PROB_FLAT}
        assert sum(probs.values()) == pytest.approx(1.0)
        assert probs[r.GAP_LABEL] == max(probs.values())
    positions = hist.groupBy("DATE").agg(F.count("*").alias("n"), F.max("position").alias("m"))
    assert positions.where(F.col("m") != F.col("n") - 1).count() == 0


def test_save_load_scores_identically(spark, sf_small, run):
    same = model.model_save_load(spark, sf_small)
    assert same.count() > 0 and same.where(~F.col("same")).count() == 0


def test_forecast_report_is_written_in_rank_order(spark, sf_small, run, tmp_path):
    out = str(tmp_path / "report")
    report = model.gap_forecast_report(spark, sf_small, out)
    rows = report.collect()
    assert [r.position for r in rows] == sorted(r.position for r in rows)
    assert all(r.PROB_GAP_UP >= s.PROB_GAP_UP for r, s in zip(rows, rows[1:]) if r.DATE == s.DATE)


def test_forecast_by_list_covers_each_list_and_repeats_the_core_report(spark, sf_small, run,
                                                                      tmp_path):
    by_list = model.gap_forecast_by_list(spark, sf_small)
    core = [tuple(r) for r in by_list.where(F.col("list_name") == "core").drop("list_name").collect()]
    report = [tuple(r) for r in model.gap_forecast_report(spark, sf_small, str(tmp_path / "r")).collect()]
    assert sorted(core) == sorted(report)
    per_list = by_list.groupBy("list_name", "DATE").agg(
        F.count("*").alias("n"), F.max("position").alias("m"), F.countDistinct("SYMBOL").alias("s")
    ).collect()
    assert per_list and all(r.m == r.n - 1 for r in per_list)
    # Each list reports its own newest session only.
    assert by_list.select("list_name", "DATE").distinct().count() == len({r.list_name for r in per_list})
    listed = {r.list_name for r in spark.read.parquet(f"{sf_small}/watchlists.parquet")
              .where(F.col("list_name").isNotNull()).select("list_name").collect()}
    assert {r.list_name for r in per_list} <= listed
