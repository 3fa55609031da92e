"""Jobs compared value for value with plain SQL of what they compute."""

from __future__ import annotations

import os

import pytest

from gapcast.plans import features, loads
from gapcast.plans import reference_sql as R
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql


def test_training_set_backfill_round_trip(spark, sf_small, tmp_path):
    """The written CSV table reads back as exactly the SQL rows."""
    out = str(tmp_path / "training")
    df = features.training_set_backfill(spark, sf_small, out)
    assert df.columns == [
        "SYMBOL", "DATE", "OPEN", "HIGH", "LOW", "CLOSE", "VWAP", "TOTTRDQTY", "NEXT_OPEN",
        "GAP", "GAP_PCT", "GAP_LABEL", "CALL_OI", "PUT_OI", "PCR",
    ]
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(sf_small), R.WATCHLIST_FEATURES_SQL))
