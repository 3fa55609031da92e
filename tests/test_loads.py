"""Loads: every landed row is either loaded or set aside with one reason."""

from __future__ import annotations

import datetime as dt

from gapcast.plans import loads
from gapcast.sources.deliveries import (
    REASON_NO_DELIVERY,
    REASON_NOT_CSV,
    REASON_SUPERSEDED,
    current_file_rows,
    quarantined_rows,
)

T1 = dt.datetime(2024, 1, 2, 18, 0)
T2 = dt.datetime(2024, 1, 3, 9, 0)

# Made-up landed rows: a re-delivered file, an interrupted download, a repeated
# row, and rows without a file name or a landing time.
ROWS = [
    ("cm02JAN2024bhav.csv", "AAA", 10.0, T1),
    ("cm02JAN2024bhav.csv", "BBB", 11.0, T1),
    ("cm02JAN2024bhav.csv", "AAA", 10.5, T2),
    ("cm02JAN2024bhav.csv", "AAA", 10.5, T2),
    ("cm03JAN2024bhav.csv.part", "AAA", 12.0, T2),
    ("cm03JAN2024bhav.csv", "AAA", 12.0, None),
    (None, "CCC", 1.0, T1),
]


def test_every_row_is_loaded_or_set_aside_once(spark):
    raw = spark.createDataFrame(ROWS, "file_name string, SYMBOL string, OPEN double, landed_at timestamp")
    current = current_file_rows(raw).select("file_name", "SYMBOL", "OPEN", "landed_at")
    aside = quarantined_rows(raw)
    assert current.count() + aside.count() == len(ROWS)
    assert sorted(tuple(r) for r in current.collect()) == [
        ("cm02JAN2024bhav.csv", "AAA", 10.5, T2), ("cm02JAN2024bhav.csv", "AAA", 10.5, T2)]
    reasons = {(r["file_name"], r["landed_at"]): r["reason"] for r in aside.collect()}
    assert reasons == {
        ("cm02JAN2024bhav.csv", T1): REASON_SUPERSEDED,
        ("cm03JAN2024bhav.csv.part", T2): REASON_NOT_CSV,
        ("cm03JAN2024bhav.csv", None): REASON_NO_DELIVERY,
        (None, T1): REASON_NO_DELIVERY,
    }
    summary = {(r["file_name"], r["reason"]): r["rows"]
               for r in loads.quarantine_summary(raw, "eq_bhav").collect()}
    assert summary[("cm02JAN2024bhav.csv", REASON_SUPERSEDED)] == 2


def test_load_quarantine_counts_match_the_tables(spark, odd_dir):
    import duckdb
    report = loads.load_quarantine(spark, odd_dir)
    total = {r["segment"]: r["n"] for r in report.groupBy("segment").sum("rows")
             .withColumnRenamed("sum(rows)", "n").collect()}
    for segment in ("eq_bhav", "fo_bhav"):
        rows = duckdb.sql(f"SELECT count(*) FROM '{odd_dir}/{segment}.parquet'").fetchall()[0][0]
        loaded = current_file_rows(spark.read.parquet(f"{odd_dir}/{segment}.parquet")).count()
        assert total.get(segment, 0) == rows - loaded
