"""Sketch reports against exact values, within the error they allow."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from gapcast.operators.open_interest import KNOWN_INSTRUMENTS
from gapcast.plans import approx, features
from gapcast.plans.inputs import derivative_rows, equity_rows


def groups(rows):
    out = defaultdict(list)
    for *key, value in rows:
        out[tuple(key)].append(value)
    return out


def assert_is_quantile(value, p, values):
    """At most one percent of the values lie between ``value`` and the exact quantile."""
    n = len(values)
    assert value in values
    assert sum(v <= value for v in values) >= math.floor((p - 0.01) * n)
    assert sum(v < value for v in values) <= math.ceil((p + 0.01) * n)


def test_gap_quantiles(spark, sf_small):
    exact = groups(features.feature_panel(spark, sf_small).select("SYMBOL", "GAP_PCT").collect())
    found = approx.approx_gap_pct_quantiles(spark, sf_small).collect()
    assert len(found) == 5 * len(exact)
    for r in found:
        assert r.rows == len(exact[r.SYMBOL,])
        assert_is_quantile(r.value, r.p, exact[r.SYMBOL,])


def test_open_interest_quantiles(spark, sf_small):
    rows = derivative_rows(spark, sf_small).where(F.col("INSTRUMENT").isin(*KNOWN_INSTRUMENTS) & F.col("OPEN_INT").isNotNull())
    exact = groups(rows.select("INSTRUMENT", "DATE", "OPEN_INT").collect())
    found = approx.approx_open_interest_quantiles(spark, sf_small).collect()
    assert len(found) == 3 * len(exact)
    for r in found:
        assert_is_quantile(r.value, r.p, exact[r.INSTRUMENT, r.DATE])


def test_market_ratio_spread(spark, sf_small):
    exact = groups(features.open_interest_summary(spark, sf_small).select("DATE", "PCR").collect())
    found = approx.approx_market_pcr_spread(spark, sf_small).collect()
    assert len(found) == len(exact)
    for r in found:
        assert r.symbols == len(exact[r.DATE,])
        for p, value in ((0.1, r.pcr_p10), (0.5, r.pcr_median), (0.9, r.pcr_p90)):
            assert_is_quantile(value, p, exact[r.DATE,])


def test_distinct_counts(spark, sf_small):
    contracts = derivative_rows(spark, sf_small)
    exact = groups((r[0], tuple(r[1:])) for r in contracts.select("DATE", *approx.CONTRACT_COLUMNS).collect())
    found = approx.approx_distinct_contracts(spark, sf_small).collect()
    assert len(found) == len(exact)
    for r in found:
        assert r.rows == len(exact[r.DATE,]) >= r.contracts
        assert abs(r.contracts / len(set(exact[r.DATE,])) - 1) <= 0.05
    months = groups(equity_rows(spark, sf_small).select(F.trunc("DATE", "month"), F.struct("SYMBOL", "DATE")).collect())
    for r in approx.approx_monthly_symbols(spark, sf_small).collect():
        rows = months.pop((r.month,))
        assert (r.rows, r.sessions) == (len(rows), len({x.DATE for x in rows}))
        assert abs(r.symbols / len({x.SYMBOL for x in rows}) - 1) <= 0.05
    assert not months


def test_heavy_symbols(spark, sf_small):
    counts = Counter(r.SYMBOL for r in derivative_rows(spark, sf_small).select("SYMBOL").collect())
    found = dict(map(tuple, approx.approx_heavy_symbols(spark, sf_small).collect()))
    for symbol, n in counts.items():
        share = n / counts.total()
        assert (symbol in found) == (share >= approx.HEAVY_SHARE)
        assert symbol not in found or math.isclose(found[symbol], share)
