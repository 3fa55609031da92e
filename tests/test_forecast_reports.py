"""Volatility, drift, importance and trading reports.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from gapcast.ml import forest
from gapcast.operators.drift import monthly_drift
from gapcast.operators.peers import gap_peers
from gapcast.plans import features, model

CONTRACT = (
    "INSTRUMENT string, SYMBOL string, DATE date, EXPIRY_DT string, STRIKE_PR double, "
    "OPTION_TYP string, SETTLE_PR double"
)


def black(forward, strike, years, volatility, side):
    cdf, spread = NormalDist().cdf, volatility * math.sqrt(years)
    d1 = math.log(forward / strike) / spread + spread / 2
    if side == "CE":
        return forward * cdf(d1) - strike * cdf(d1 - spread)
    return strike * cdf(spread - d1) - forward * cdf(-d1)


def contracts(spark, volatility, sessions, expiries, strikes, forward=1000.0):
    rows = []
    for day in sessions:
        for expiry in (e for e in expiries if e >= day):
            text, years = expiry.strftime("%d-%b-%Y"), (expiry - day).days / 365
            rows.append(("FUTSTK", "ABC", day, text, 0.0, "XX", forward))
            for strike in strikes:
                for side in ("CE", "PE"):
                    price = black(forward, strike, years, volatility, side) if years else max(forward - strike, 0.0)
                    rows.append(("OPTSTK", "ABC", day, text, strike, side, price))
    return spark.createDataFrame(rows, CONTRACT)


def test_drift_equals_comparing_both_distributions_at_every_value(spark):
    rng = random.Random(3)
    rows = [(dt.date(2024, m, 1 + i % 28), rng.choice([0.0, rng.gauss(m, 2)]), 7.0, float(m)) for m in (1, 2, 4) for i in range(300)]
    found = monthly_drift(spark.createDataFrame(rows, "DATE date, a double, same double, apart double"), ["a", "same", "apart"])
    result = {(r.month.month, r.feature): r for r in found.collect()}
    assert len(result) == 6
    for month in (2, 4):
        own, earlier = [r[1] for r in rows if r[0].month == month], [r[1] for r in rows if r[0].month < month]
        share = lambda values, x: sum(v <= x for v in values) / len(values)
        expected = max(abs(share(own, x) - share(earlier, x)) for x in own + earlier)
        assert result[month, "a"].drift == pytest.approx(expected)
        assert (result[month, "a"].rows, result[month, "a"].earlier_rows) == (len(own), len(earlier))
        assert result[month, "same"].drift == 0 and result[month, "apart"].drift == 1


def test_strategy_returns_by_hand(spark):
    first, second = dt.date(2024, 5, 2), dt.date(2024, 5, 3)
    rows = [(first, 10.0, 100.0, "GAP_UP"), (first, 4.0, 100.0, "GAP_DOWN"), (first, 1.0, 100.0, "FLAT"),
            (second, -5.0, 100.0, "FLAT")]
    found = sorted(model.strategy_returns(spark.createDataFrame(rows, "DATE date, GAP double, CLOSE double, pred_label string")).collect())
    assert [tuple(r) for r in found] == [
        (first, 3, 1, 1, pytest.approx(0.05), pytest.approx(0.03), pytest.approx(1.03)),
        (second, 1, 0, 0, pytest.approx(-0.05), 0.0, pytest.approx(1.03)),
    ]


def test_importance_shares_the_holdout_accuracy(spark, sf_small):
    found = model.gap_feature_importance(spark, sf_small).collect()
    assert sorted(r.feature for r in found) == sorted(model.MODEL_FEATURES)
    holdout = model._read(spark, model.trained_run(spark, sf_small), "holdout")
    hits = holdout.where(F.col("pred_label") == F.col("GAP_LABEL")).count() / holdout.count()
    assert [r.accuracy for r in found] == pytest.approx([hits] * 9)
    assert all(r.rows == holdout.count() and r.importance == r.accuracy - r.shuffled_accuracy for r in found)
    assert sorted(model.gap_feature_importance(spark, sf_small).collect()) == sorted(found)
    fitted = model.trained_run(spark, sf_small)["model"]
    constant = holdout.select("SYMBOL", "DATE", *model.MODEL_FEATURES, "GAP_LABEL").withColumn("PCR", F.lit(1.0))
    unmoved = model.feature_importance(fitted, forest.score(fitted, constant)).where("feature = 'PCR'").first()
    assert unmoved.importance == 0


def test_calibration_bands_cover_the_holdout(spark, sf_small):
    bands = model.confidence_calibration(spark, sf_small).collect()
    holdout = model._read(spark, model.trained_run(spark, sf_small), "holdout")
    assert sum(r.rows for r in bands) == holdout.count()
    for r in bands:
        assert r.band / 10 <= r.mean_confidence <= (r.band + 1) / 10 + 1e-12 and 0 <= r.hit_rate <= 1


def test_walk_forward_counts_earlier_rows_only(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = features.watchlist_features(spark, folder).groupBy(F.trunc("DATE", "month").alias("month")).count().collect()
    counts = dict(sorted(map(tuple, rows)))
    months = list(counts)
    found = {r.month: r for r in model.walk_forward_backtest(spark, folder).collect()}
    assert list(sorted(found)) == months[3:]
    for month, r in found.items():
        assert r.test_rows == counts[month] and r.train_rows == sum(n for m, n in counts.items() if m < month)
        assert 0 <= r.accuracy <= 1 and 0 <= r.flat_share <= 1
    sessions = model.gap_strategy_backtest(spark, folder).collect()
    assert sum(r.rows for r in sessions) == sum(r.test_rows for r in found.values())
    assert all(r.longs + r.shorts <= r.rows for r in sessions)


def test_peers_are_the_same_for_any_block_size(spark):
    rng = random.Random(5)
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(40)]
    market = [rng.gauss(0, 1) for _ in days]
    rows = [(f"S{s}", d, round(m * s / 9 + rng.gauss(0, 1), 2)) for s in range(12) for d, m in zip(days, market) if rng.random() < 0.9]
    rows += [("STILL", d, 0.5) for d in days] + [("SHORT", d, float(i)) for i, d in enumerate(days[:19])]
    rows += [("S3 ", d, g) for s, d, g in rows if s == "S3"] + [(None, days[0], 1.0), ("S1", None, 1.0), ("S2", days[0], None)][:2]
    given = spark.createDataFrame(rows, "SYMBOL string, DATE date, GAP_PCT double")
    whole = sorted(gap_peers(given, 15).collect())
    assert whole == sorted(gap_peers(given, 15, block=4).collect())
    assert len(whole) == 13 * 5 and not {"STILL", "SHORT"} & {x for r in whole for x in (r.SYMBOL, r.peer)}
    first = {r.SYMBOL: r for r in whole if r.place == 1}
    assert first["S3"].peer == "S3 " and first["S3"].correlation == 1
    assert gap_peers(given.limit(0), 0).count() == 0


def test_saved_model_changes_only_for_a_better_one(spark, data_root, tmp_path):
    folder, out = f"{data_root}/sf0.01", str(tmp_path / "update")
    log = sorted(model.monthly_model_update(spark, folder, out).collect())
    offers = {r.month: r for r in model.walk_forward_backtest(spark, folder).collect()}
    assert [r.month for r in log] == sorted(offers)
    saved = None
    for r in log:
        assert (r.test_rows, r.new_accuracy, r.saved_from) == (offers[r.month].test_rows, offers[r.month].accuracy, saved)
        assert r.replaced == (saved is None or r.new_accuracy > r.saved_accuracy)
        saved = r.month if r.replaced else saved
    assert forest.model_features(forest.load_model(f"{out}/models/{saved}")) == model.MODEL_FEATURES


def test_relative_features_look_at_the_last_thirty_days_only(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 2), dt.date(2024, 1, 31), dt.date(2024, 6, 3)]
    values = [2.0, 4.0, 8.0, 7.0, 1.0]
    rows = [("A", d, *[v] * 9) for d, v in zip(days, values)] + [("B", d, *[0.0] * 9) for d in days]
    given = spark.createDataFrame(rows, "SYMBOL string, DATE date, " + ", ".join(f"{c} double" for c in model.MODEL_FEATURES))
    found = sorted((r.SYMBOL, r.DATE, r.PCR, r.REL_PCR, r.REL_OPEN) for r in model.relative_features(given).collect())
    half = 7 / (14 / 3) - 1
    assert found == [("A", days[1], 4.0, 1.0, 1.0), ("A", days[1], 8.0, 3.0, 3.0), ("A", days[3], 7.0, pytest.approx(half), pytest.approx(half))]
