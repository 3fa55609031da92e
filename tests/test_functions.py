"""Scalar column functions against plain Python on rows built here."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from gapcast.functions import columns as C


def test_round2_matches_numpy_half_even(spark):
    values = [i / 1000 for i in range(-20000, 20001, 7)] + [0.125, 0.135, -0.305, 0.305, 2.675]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(C.round2("x")).collect()]
    want = [float(np.round(v, 2)) + 0.0 for v in values]
    assert got == want


def test_gap_label_band_edges(spark):
    rows = [(0.31,), (0.3,), (-0.3,), (-0.31,), (None,), (0.0,)]
    df = spark.createDataFrame(rows, "p double")
    got = [r[0] for r in df.select(C.gap_label("p")).collect()]
    assert got == ["GAP_UP", "FLAT", "FLAT", "GAP_DOWN", "FLAT", "FLAT"]


def test_put_call_ratio_zero_calls_gives_put_total(spark):
    df = spark.createDataFrame([(10, 0), (10, 4), (0, 0)], "p long, c long")
    got = [r[0] for r in df.select(C.put_call_ratio("p", "c")).collect()]
    assert got == [10.0, 2.5, 0.0]


def test_vwap_missing_and_zero_quantity(spark):
    # Made-up bars: a normal one, zero quantity, missing quantity, NaN value.
    rows = [(1000.0, 3), (0.0, 0), (5.0, None), (float("nan"), 2)]
    df = spark.createDataFrame(rows, "v double, q long")
    got = [r[0] for r in df.select(C.vwap("v", "q")).collect()]
    assert got == [333.33, None, None, None]


def test_file_date_parses_name_and_rejects_junk(spark):
    df = spark.createDataFrame([("cm04JAN2024bhav.csv",), ("fo29feb2024bhav.csv",), ("junk",)], "n string")
    got = [r[0] for r in df.select(C.file_date("n")).collect()]
    assert got == [dt.date(2024, 1, 4), dt.date(2024, 2, 29), None]


def test_weekdays_between_matches_brute_force(spark):
    start = dt.date(2024, 1, 1)
    pairs = [(start + dt.timedelta(days=a), start + dt.timedelta(days=a + b))
             for a in range(0, 14) for b in range(-2, 30)]
    df = spark.createDataFrame(pairs, "s date, e date")
    got = [r[0] for r in df.select(C.weekdays_between("s", "e")).collect()]
    want = [sum(1 for k in range((e - s).days + 1) if (s + dt.timedelta(days=k)).weekday() < 5)
            if e >= s else 0 for s, e in pairs]
    assert got == want


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 4, 23, 30),)], "t timestamp")
    assert df.select(C.utc_date("t")).first()[0] == dt.date(2024, 1, 4)
    assert df.select(F.col("t")).count() == 1
