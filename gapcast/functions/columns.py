"""Scalar column functions of the gap model.

All of them are built-in Spark expressions so that they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flat band of the gap label, in percent of the close.
FLAT_BAND_PCT = 0.3

GAP_UP = "GAP_UP"
GAP_DOWN = "GAP_DOWN"
FLAT = "FLAT"
GAP_LABELS = (FLAT, GAP_DOWN, GAP_UP)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that it counts as missing everywhere."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def round2(c: Column | str) -> Column:
    """Round to 2 decimals half to even: ``rint(x * 100) / 100``.

    ``rint`` rounds half to even on the scaled value, matching NumPy's rounding;
    ``+ 0.0`` turns a negative zero into zero.
    """
    return F.rint(_col(c) * 100) / 100 + F.lit(0.0)


def file_date(name: Column | str) -> Column:
    """Session date named by a daily file: ``DDMONYYYY`` in characters 3-11; NULL if not a date."""
    return F.try_to_date(F.substring(_col(name), 3, 9), "ddMMMyyyy")


def parse_day_month_year(text: Column | str) -> Column:
    """Parse ``DD-Mon-YYYY`` (month name in any case); NULL when unparsable."""
    return F.try_to_date(_col(text), "dd-MMM-yyyy")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def iso_weekday(d: Column | str) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return F.weekday(_col(d)) + 1


def weekdays_between(start: Column | str, end: Column | str) -> Column:
    """Number of Monday-to-Friday dates in ``[start, end]``; 0 when ``end < start``.

    Closed form over whole weeks plus the partial week, so no calendar rows
    are generated.
    """
    s, e = _col(start), _col(end)
    days = F.datediff(e, s) + 1
    weeks = F.floor(days / 7)
    rem = days - weeks * 7
    w = F.weekday(s)
    first = F.greatest(F.lit(0), F.least(w + rem - 1, F.lit(4)) - w + 1)
    wrapped = F.greatest(F.lit(0), F.least(w + rem - 8, F.lit(4)) + 1)
    n = weeks * 5 + first + wrapped
    return F.when(days > 0, n).otherwise(F.lit(0)).cast("bigint")


def vwap(value: Column | str, qty: Column | str) -> Column:
    """Traded value over traded quantity, 2 decimals; NULL for 0 or missing inputs."""
    v = nan_to_null(value)
    q = _col(qty)
    return round2(F.try_divide(v, F.when(q != 0, q.cast("double"))))


def gap_pct(gap: Column | str, close: Column | str) -> Column:
    """Gap in percent of the close, 2 decimals; NULL on a zero or missing close."""
    c = _col(close)
    return round2(F.try_divide(_col(gap), F.when(c != 0, c)) * 100)


def gap_label(pct: Column | str, threshold: float = FLAT_BAND_PCT) -> Column:
    """GAP_UP above the band, GAP_DOWN below it, FLAT inside it or when unknown."""
    p = _col(pct)
    return (
        F.when(p > F.lit(threshold), F.lit(GAP_UP))
        .when(p < F.lit(-threshold), F.lit(GAP_DOWN))
        .otherwise(F.lit(FLAT))
    )


def put_call_ratio(put: Column | str, call: Column | str) -> Column:
    """Put over call open interest; with no call open interest the put total itself."""
    p = _col(put).cast("double")
    c = _col(call).cast("double")
    return p / F.when(c == 0, F.lit(1.0)).otherwise(c)
