"""Data-quality reports against plain pandas over the small tables with odd rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from gapcast.operators import quality as operators_quality
from gapcast.plans import quality


def _current(df: pd.DataFrame) -> pd.DataFrame:
    df = df[df.file_name.str.endswith(".csv")]
    latest = df.groupby("file_name").landed_at.transform("max")
    out = df[df.landed_at == latest].copy()
    out["DATE"] = pd.to_datetime(out.file_name.str[2:11], format="%d%b%Y").dt.date
    return out


def _row_counts(frame: pd.DataFrame) -> pd.Series:
    return frame.astype(str).apply(tuple, axis=1).value_counts()


def test_duplicate_bar_days(spark, odd_dir):
    eq = _current(pd.read_parquet(f"{odd_dir}/eq_bhav.parquet"))
    groups = eq.groupby(["SYMBOL", "DATE"]).size()
    want = {k: n for k, n in groups.items() if n >= 2}
    got = {(r.SYMBOL, r.DATE): r.bars for r in quality.duplicate_bar_days(spark, odd_dir).collect()}
    assert got == want


def test_symbol_text_variants(spark, odd_dir):
    texts = pd.concat([pd.read_parquet(f"{odd_dir}/{t}.parquet", columns=["SYMBOL"])
                       for t in ("eq_bhav", "fo_bhav", "watchlists")]).SYMBOL.dropna()
    norm = texts.str.strip().str.upper()
    want = {}
    for key, group in texts.groupby(norm):
        variants = sorted(set(group))
        if len(variants) >= 2:
            want[key] = (variants, int((group != key).sum()))
    got = {r.normalized: (list(r.variants), r.rows)
           for r in quality.symbol_text_variants(spark, odd_dir).collect()}
    assert got == want


def test_redelivery_diff(spark, odd_dir):
    got = {(r.source_table, r.file_name): r for r in quality.redelivery_diff(spark, odd_dir).collect()}
    for table in ("eq_bhav", "fo_bhav"):
        df = pd.read_parquet(f"{odd_dir}/{table}.parquet")
        per_file = df.groupby("file_name").landed_at.unique()
        for name, landings in per_file.items():
            if len(landings) < 2:
                assert (table, name) not in got
                continue
            landings = sorted(landings)
            cols = [c for c in df.columns if c != "landed_at"]
            latest = df[(df.file_name == name) & (df.landed_at == landings[-1])][cols]
            prev = df[(df.file_name == name) & (df.landed_at == landings[-2])][cols]
            a, b = _row_counts(latest), _row_counts(prev)
            only_latest = int((a.sub(b, fill_value=0)).clip(lower=0).sum())
            only_prev = int((b.sub(a, fill_value=0)).clip(lower=0).sum())
            r = got[(table, name)]
            assert (r.deliveries, r.rows_latest, r.rows_previous) == (len(landings), len(latest), len(prev))
            assert (r.only_latest, r.only_previous) == (only_latest, only_prev)


def test_session_gaps_per_symbol(spark, odd_dir):
    eq = _current(pd.read_parquet(f"{odd_dir}/eq_bhav.parquet"))
    got = {r.SYMBOL: r for r in quality.session_gaps_per_symbol(spark, odd_dir).collect()}
    for sym, g in eq.groupby("SYMBOL"):
        days = sorted(set(g.DATE))
        span = [d for d in (days[0] + dt.timedelta(k) for k in range((days[-1] - days[0]).days + 1))
                if d.weekday() < 5]
        missing = len([d for d in span if d not in set(days)])
        longest = max([sum(1 for k in range(1, (b - a).days) if (a + dt.timedelta(k)).weekday() < 5)
                       for a, b in zip(days, days[1:])] or [0])
        r = got[sym]
        assert (r.first_date, r.last_date, r.sessions, r.missing_weekdays, r.longest_span) == (
            days[0], days[-1], len(days), missing, longest)


def test_more_rows_are_compared_by_more_tasks(spark, monkeypatch):
    # Made-up contracts, each of which stands twice.
    rows = spark.range(2000).selectExpr("'fo' AS file_name", "id AS OPEN_INT", "double(id) AS CLOSE", "now() AS landed_at")
    monkeypatch.setattr(operators_quality, "COMPARED_ROWS", 500)
    found = operators_quality.counted_rows(rows.union(rows)).withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 2000 and {r["_c"] for r in found} == {2} and len({r["task"] for r in found}) == 8
