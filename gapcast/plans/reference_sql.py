"""Plain SQL statements of what several jobs compute, for checking them.

Each constant is one DuckDB statement over views named like the tables
(``eq_bhav``, ``fo_bhav``, ``watchlists``); the test suite runs it next to the
Spark job and compares the rows.  Shared pieces are named common table
expressions, so the statements read the same way as the jobs are built:
current deliveries, dated rows, bars, open-interest totals.
"""

# Session date from a daily file name: DDMONYYYY in characters 3-11.
_FILE_DATE = "try_strptime(substr(file_name, 3, 9), '%d%b%Y')::DATE"

# Current equity and derivatives file rows: '.csv' names, latest delivery,
# repeats kept, NaN as NULL, dated by file name.  NaN is recognised by its text
# form: DuckDB folds isnan() of a Parquet column to false in some projections
# when the column's statistics carry no NaN.
CURRENT_ROWS = f"""
eq_latest AS (
    SELECT file_name, max(landed_at) AS landed_at FROM eq_bhav
    WHERE file_name LIKE '%.csv' GROUP BY file_name
),
eq AS (
    SELECT e.SYMBOL, e.SERIES,
           CASE WHEN e.OPEN::VARCHAR IN ('nan', '-nan') THEN NULL ELSE e.OPEN END AS OPEN,
           CASE WHEN e.HIGH::VARCHAR IN ('nan', '-nan') THEN NULL ELSE e.HIGH END AS HIGH,
           CASE WHEN e.LOW::VARCHAR IN ('nan', '-nan') THEN NULL ELSE e.LOW END AS LOW,
           CASE WHEN e.CLOSE::VARCHAR IN ('nan', '-nan') THEN NULL ELSE e.CLOSE END AS CLOSE,
           CASE WHEN e.LAST::VARCHAR IN ('nan', '-nan') THEN NULL ELSE e.LAST END AS LAST,
           CASE WHEN e.PREVCLOSE::VARCHAR IN ('nan', '-nan') THEN NULL ELSE e.PREVCLOSE END AS PREVCLOSE,
           e.TOTTRDQTY,
           CASE WHEN e.TOTTRDVAL::VARCHAR IN ('nan', '-nan') THEN NULL ELSE e.TOTTRDVAL END AS TOTTRDVAL,
           e.TIMESTAMP, e.TOTALTRADES, e.ISIN, e.file_name, e.landed_at,
           {_FILE_DATE.replace('file_name', 'e.file_name')} AS "DATE"
    FROM eq_bhav e JOIN eq_latest l ON e.file_name = l.file_name AND e.landed_at = l.landed_at
),
fo_latest AS (
    SELECT file_name, max(landed_at) AS landed_at FROM fo_bhav
    WHERE file_name LIKE '%.csv' GROUP BY file_name
),
fo AS (
    SELECT f.*, {_FILE_DATE.replace('file_name', 'f.file_name')} AS "DATE"
    FROM fo_bhav f JOIN fo_latest l ON f.file_name = l.file_name AND f.landed_at = l.landed_at
)"""

# Open-interest totals per symbol and session over call and put option rows.
OPEN_INTEREST = """
oi AS (
    SELECT SYMBOL, "DATE",
           coalesce(sum(CASE WHEN OPTION_TYP = 'CE' THEN OPEN_INT END), 0)::BIGINT AS CALL_OI,
           coalesce(sum(CASE WHEN OPTION_TYP = 'PE' THEN OPEN_INT END), 0)::BIGINT AS PUT_OI
    FROM fo
    WHERE INSTRUMENT IN ('OPTIDX', 'OPTSTK') AND OPTION_TYP IN ('CE', 'PE')
    GROUP BY SYMBOL, "DATE"
),
oi_ratio AS (
    SELECT *, PUT_OI::DOUBLE / CASE WHEN CALL_OI = 0 THEN 1 ELSE CALL_OI END AS PCR FROM oi
)"""

# Every bar with VWAP, the next bar's open, the gap and its label.
LABELLED_BARS = """
bars AS (
    SELECT *,
           round_even(TOTTRDVAL / CASE WHEN TOTTRDQTY <> 0 THEN TOTTRDQTY::DOUBLE END * 100, 0)
               / 100 + 0.0 AS VWAP,
           lead(OPEN) OVER (
               PARTITION BY SYMBOL
               ORDER BY "DATE", SERIES NULLS FIRST, OPEN NULLS FIRST, HIGH NULLS FIRST,
                        LOW NULLS FIRST, CLOSE NULLS FIRST, TOTTRDQTY NULLS FIRST,
                        TOTTRDVAL NULLS FIRST, LAST NULLS FIRST, PREVCLOSE NULLS FIRST,
                        TOTALTRADES NULLS FIRST, ISIN NULLS FIRST, TIMESTAMP NULLS FIRST,
                        file_name NULLS FIRST, landed_at NULLS FIRST
           ) AS NEXT_OPEN,
           lead("DATE") OVER (
               PARTITION BY SYMBOL
               ORDER BY "DATE", SERIES NULLS FIRST, OPEN NULLS FIRST, HIGH NULLS FIRST,
                        LOW NULLS FIRST, CLOSE NULLS FIRST, TOTTRDQTY NULLS FIRST,
                        TOTTRDVAL NULLS FIRST, LAST NULLS FIRST, PREVCLOSE NULLS FIRST,
                        TOTALTRADES NULLS FIRST, ISIN NULLS FIRST, TIMESTAMP NULLS FIRST,
                        file_name NULLS FIRST, landed_at NULLS FIRST
           ) AS NEXT_DATE
    FROM eq
),
gaps AS (
    SELECT *, NEXT_OPEN - CLOSE AS GAP,
           round_even((NEXT_OPEN - CLOSE) / CASE WHEN CLOSE <> 0 THEN CLOSE END * 100 * 100, 0)
               / 100 + 0.0 AS GAP_PCT
    FROM bars
),
labelled AS (
    SELECT *, CASE WHEN GAP_PCT > 0.3 THEN 'GAP_UP' WHEN GAP_PCT < -0.3 THEN 'GAP_DOWN'
                   ELSE 'FLAT' END AS GAP_LABEL
    FROM gaps
)"""

_FEATURES = """
SELECT b.SYMBOL, b."DATE", b.OPEN, b.HIGH, b.LOW, b.CLOSE, b.VWAP, b.TOTTRDQTY, b.NEXT_OPEN,
       b.GAP, b.GAP_PCT, b.GAP_LABEL, o.CALL_OI, o.PUT_OI, o.PCR
FROM labelled b JOIN oi_ratio o ON b.SYMBOL = o.SYMBOL AND b."DATE" = o."DATE"
WHERE b.OPEN IS NOT NULL AND b.HIGH IS NOT NULL AND b.LOW IS NOT NULL AND b.CLOSE IS NOT NULL
  AND b.VWAP IS NOT NULL AND b.TOTTRDQTY IS NOT NULL AND b.NEXT_OPEN IS NOT NULL
  AND b.GAP IS NOT NULL AND b.GAP_PCT IS NOT NULL"""

# The labelled feature table of every symbol in the files.
FEATURE_PANEL_SQL = f"WITH {CURRENT_ROWS},{OPEN_INTEREST},{LABELLED_BARS}{_FEATURES}"

# The labelled feature table of the core watchlist's exact symbol texts.  A
# symbol's rows depend on its own bars only, so the panel is filtered.
WATCHLIST_FEATURES_SQL = (
    f"WITH {CURRENT_ROWS},{OPEN_INTEREST},{LABELLED_BARS}, panel AS ({_FEATURES}) "
    "SELECT * FROM panel WHERE SYMBOL IN (SELECT SYMBOL FROM watchlists WHERE list_name = 'core')"
)

# Call and put open interest and the put/call ratio per symbol and session.
OPEN_INTEREST_SUMMARY_SQL = (
    f"WITH {CURRENT_ROWS},{OPEN_INTEREST} SELECT SYMBOL, \"DATE\", CALL_OI, PUT_OI, PCR FROM oi_ratio"
)

# Every current bar with its next open, gap and label, nothing dropped.
NEXT_SESSION_GAP_SQL = (
    f"WITH {CURRENT_ROWS},{LABELLED_BARS} "
    "SELECT SYMBOL, \"DATE\", SERIES, OPEN, CLOSE, NEXT_OPEN, GAP, GAP_PCT, GAP_LABEL FROM labelled"
)

# Market-wide call and put totals and put/call ratio per session.
MARKET_PCR_DAILY_SQL = (
    f"WITH {CURRENT_ROWS},{OPEN_INTEREST} "
    "SELECT \"DATE\", count(*) AS symbols, sum(CALL_OI)::BIGINT AS call_oi, sum(PUT_OI)::BIGINT AS put_oi, "
    "sum(PUT_OI)::DOUBLE / CASE WHEN sum(CALL_OI) = 0 THEN 1 ELSE sum(CALL_OI) END AS market_pcr "
    "FROM oi GROUP BY \"DATE\""
)

# Open-interest rows whose symbol has no equity bar on that session.
OPTIONS_WITHOUT_BARS_SQL = (
    f"WITH {CURRENT_ROWS},{OPEN_INTEREST} "
    "SELECT SYMBOL, \"DATE\", CALL_OI, PUT_OI FROM oi "
    "WHERE NOT EXISTS (SELECT 1 FROM eq WHERE eq.SYMBOL = oi.SYMBOL AND eq.\"DATE\" = oi.\"DATE\")"
)

# Per symbol, how often the next session opened up, down or flat.
GAP_LABEL_DISTRIBUTION_SQL = (
    f"WITH {CURRENT_ROWS},{OPEN_INTEREST},{LABELLED_BARS}, panel AS ({_FEATURES}) "
    "SELECT SYMBOL, count(*) AS rows, count(*) FILTER (WHERE GAP_LABEL = 'FLAT') AS flat, "
    "count(*) FILTER (WHERE GAP_LABEL = 'GAP_DOWN') AS gap_down, "
    "count(*) FILTER (WHERE GAP_LABEL = 'GAP_UP') AS gap_up, "
    "count(*) FILTER (WHERE GAP_LABEL = 'GAP_UP') / count(*) AS up_share, "
    "count(*) FILTER (WHERE GAP_LABEL = 'GAP_DOWN') / count(*) AS down_share "
    "FROM panel GROUP BY SYMBOL"
)

# The weekdays of the year ending on the newest equity session.
WEEKDAY_CALENDAR_SQL = f"""
WITH e AS (SELECT max({_FILE_DATE}) AS e FROM eq_bhav WHERE file_name LIKE '%.csv')
SELECT d::DATE AS "DATE"
FROM e, range(e.e - INTERVAL 365 DAY, e.e + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
WHERE isodow(d) <= 5"""

# Every delivery of every daily file with its landing lag and order.
LATE_FILE_REPORT_SQL = f"""
WITH d AS (
    SELECT 'eq_bhav' AS source_table, file_name, landed_at, count(*) AS rows FROM eq_bhav
    GROUP BY file_name, landed_at
    UNION ALL
    SELECT 'fo_bhav', file_name, landed_at, count(*) FROM fo_bhav GROUP BY file_name, landed_at
),
dated AS (
    SELECT *, {_FILE_DATE} AS file_date,
           row_number() OVER (PARTITION BY source_table, file_name ORDER BY landed_at) AS delivery_no,
           count(*) OVER (PARTITION BY source_table, file_name) AS deliveries
    FROM d
)
SELECT source_table, file_name, file_date, landed_at, rows::BIGINT AS rows,
       (timezone('UTC', landed_at)::DATE - file_date)::INT AS lag_days,
       (timezone('UTC', landed_at)::DATE - file_date) > 0 AS late,
       delivery_no::INT AS delivery_no, delivery_no < deliveries AS superseded
FROM dated"""

# Per current equity file: bar defect counts.
BAR_QUALITY_SQL = f"""
WITH {CURRENT_ROWS},
raw_eq AS (
    SELECT e.*, {_FILE_DATE.replace('file_name', 'e.file_name')} AS "DATE"
    FROM eq_bhav e JOIN eq_latest l ON e.file_name = l.file_name AND e.landed_at = l.landed_at
),
per_file AS (
    SELECT file_name, "DATE", count(*) AS rows,
           count(*) FILTER (WHERE TOTTRDQTY = 0 AND TOTTRDVAL = 0) AS zero_volume,
           count(*) FILTER (WHERE TOTTRDQTY = 0 AND TOTTRDVAL > 0
                            AND NOT TOTTRDVAL::VARCHAR IN ('nan', '-nan')) AS value_without_volume,
           count(*) FILTER (WHERE OPEN IS NULL OR OPEN::VARCHAR IN ('nan', '-nan')
               OR HIGH IS NULL OR HIGH::VARCHAR IN ('nan', '-nan')
               OR LOW IS NULL OR LOW::VARCHAR IN ('nan', '-nan')
               OR CLOSE IS NULL OR CLOSE::VARCHAR IN ('nan', '-nan')
               OR TOTTRDQTY IS NULL OR TOTTRDVAL IS NULL
               OR TOTTRDVAL::VARCHAR IN ('nan', '-nan')) AS missing_values
    FROM raw_eq GROUP BY file_name, "DATE"
),
distinct_rows AS (
    SELECT file_name, count(*) AS n FROM (
        SELECT DISTINCT SYMBOL, SERIES, OPEN, HIGH, LOW, CLOSE, LAST, PREVCLOSE, TOTTRDQTY,
               TOTTRDVAL, TIMESTAMP, TOTALTRADES, ISIN, file_name FROM raw_eq
    ) GROUP BY file_name
),
multi AS (
    SELECT file_name, count(*) AS multi_bar_symbols FROM (
        SELECT file_name, SYMBOL FROM raw_eq GROUP BY file_name, SYMBOL HAVING count(*) >= 2
    ) GROUP BY file_name
)
SELECT p.file_name, p."DATE", p.rows::BIGINT AS rows, p.zero_volume::BIGINT AS zero_volume,
       p.value_without_volume::BIGINT AS value_without_volume,
       p.missing_values::BIGINT AS missing_values, (p.rows - d.n)::BIGINT AS repeated_rows,
       coalesce(m.multi_bar_symbols, 0)::BIGINT AS multi_bar_symbols
FROM per_file p JOIN distinct_rows d USING (file_name) LEFT JOIN multi m USING (file_name)"""

# The feature panel as a named expression, for statements built on it.
_PANEL = f"WITH {CURRENT_ROWS},{OPEN_INTEREST},{LABELLED_BARS}, panel AS ({_FEATURES}) "

# Option rows with a call or put code exactly as written, and their expiry date.
_OPTIONS = """
options AS (
    SELECT *, try_strptime(EXPIRY_DT, '%d-%b-%Y')::DATE AS EXPIRY FROM fo
    WHERE INSTRUMENT IN ('OPTIDX', 'OPTSTK') AND OPTION_TYP IN ('CE', 'PE')
)"""

# Per symbol: the size and spread of its overnight gaps in percent.
GAP_STATS_SQL = _PANEL + """
SELECT SYMBOL, count(*) AS rows, avg(GAP_PCT) AS mean_gap_pct, stddev_samp(GAP_PCT) AS stddev_gap_pct,
       avg(abs(GAP_PCT)) AS mean_abs_gap_pct, min(GAP_PCT) AS min_gap_pct, max(GAP_PCT) AS max_gap_pct
FROM panel GROUP BY SYMBOL"""

_LABELS = "(VALUES ('FLAT'), ('GAP_DOWN'), ('GAP_UP')) AS l(GAP_LABEL)"

# Market-wide label counts and mean gap per calendar month, all three labels.
MONTHLY_GAP_SUMMARY_SQL = _PANEL + f"""
, months AS (SELECT DISTINCT date_trunc('month', "DATE")::DATE AS month FROM panel)
SELECT m.month, l.GAP_LABEL, count(p.SYMBOL)::BIGINT AS rows, avg(p.GAP_PCT) AS mean_gap_pct
FROM months m CROSS JOIN {_LABELS}
LEFT JOIN panel p ON date_trunc('month', p."DATE")::DATE = m.month AND p.GAP_LABEL = l.GAP_LABEL
GROUP BY m.month, l.GAP_LABEL"""

# Label shares by weekday of the session.
WEEKDAY_GAP_PROFILE_SQL = _PANEL + f"""
, days AS (SELECT isodow("DATE")::INT AS weekday, count(*) AS total FROM panel GROUP BY 1)
SELECT d.weekday, l.GAP_LABEL, count(p.SYMBOL)::BIGINT AS rows, count(p.SYMBOL) / d.total AS share
FROM days d CROSS JOIN {_LABELS}
LEFT JOIN panel p ON isodow(p."DATE") = d.weekday AND p.GAP_LABEL = l.GAP_LABEL
GROUP BY d.weekday, l.GAP_LABEL, d.total"""

# Per session date, the ten largest overnight gaps in either direction.
TOP_GAP_SESSIONS_SQL = _PANEL + """
, ranked AS (
    SELECT "DATE", row_number() OVER (PARTITION BY "DATE" ORDER BY abs(GAP_PCT) DESC, SYMBOL,
           GAP_PCT, OPEN, CLOSE)::INT AS rank, SYMBOL, GAP_PCT, GAP_LABEL FROM panel
)
SELECT * FROM ranked WHERE rank <= 10"""

# Call and put open interest and put/call ratio per symbol, session and expiry.
OI_BY_EXPIRY_SQL = f"""WITH {CURRENT_ROWS},{_OPTIONS}
SELECT SYMBOL, "DATE", EXPIRY,
       coalesce(sum(CASE WHEN OPTION_TYP = 'CE' THEN OPEN_INT END), 0)::BIGINT AS CALL_OI,
       coalesce(sum(CASE WHEN OPTION_TYP = 'PE' THEN OPEN_INT END), 0)::BIGINT AS PUT_OI,
       coalesce(sum(CASE WHEN OPTION_TYP = 'PE' THEN OPEN_INT END), 0)::DOUBLE
           / CASE WHEN coalesce(sum(CASE WHEN OPTION_TYP = 'CE' THEN OPEN_INT END), 0) = 0 THEN 1
                  ELSE sum(CASE WHEN OPTION_TYP = 'CE' THEN OPEN_INT END) END AS PCR
FROM options GROUP BY SYMBOL, "DATE", EXPIRY"""

# The option chain: calls and puts of one strike side by side.
OPTION_CHAIN_SQL = f"""WITH {CURRENT_ROWS},{_OPTIONS}
SELECT SYMBOL, "DATE", EXPIRY, STRIKE_PR,
       sum(CASE WHEN OPTION_TYP = 'CE' THEN OPEN_INT END)::BIGINT AS call_oi,
       sum(CASE WHEN OPTION_TYP = 'PE' THEN OPEN_INT END)::BIGINT AS put_oi,
       max(CASE WHEN OPTION_TYP = 'CE' THEN SETTLE_PR END) AS call_settle,
       max(CASE WHEN OPTION_TYP = 'PE' THEN SETTLE_PR END) AS put_settle
FROM options GROUP BY SYMBOL, "DATE", EXPIRY, STRIKE_PR"""

# Per symbol, session and side: the strike with the most open interest.
MAX_OI_STRIKES_SQL = f"""WITH {CURRENT_ROWS},{_OPTIONS},
by_strike AS (
    SELECT SYMBOL, "DATE", OPTION_TYP AS side, STRIKE_PR, sum(OPEN_INT) AS oi
    FROM options GROUP BY SYMBOL, "DATE", OPTION_TYP, STRIKE_PR
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY SYMBOL, "DATE", side
                                 ORDER BY oi DESC NULLS LAST, STRIKE_PR) AS k,
           sum(oi) OVER (PARTITION BY SYMBOL, "DATE", side) AS total
    FROM by_strike
)
SELECT SYMBOL, "DATE", side, STRIKE_PR + 0.0 AS strike, oi::BIGINT AS max_oi,
       coalesce(total, 0)::BIGINT AS total_oi
FROM ranked WHERE k = 1"""

# Day-over-day change of call and put open interest per symbol.
OI_DAY_CHANGE_SQL = f"""WITH {CURRENT_ROWS},{OPEN_INTEREST},
changes AS (
    SELECT SYMBOL, "DATE", lag("DATE") OVER w AS prev_date,
           (CALL_OI - lag(CALL_OI) OVER w)::BIGINT AS call_change,
           (PUT_OI - lag(PUT_OI) OVER w)::BIGINT AS put_change,
           PCR - lag(PCR) OVER w AS pcr_change
    FROM oi_ratio WINDOW w AS (PARTITION BY SYMBOL ORDER BY "DATE")
)
SELECT *, sign(call_change + put_change)::INT AS oi_direction FROM changes"""

# Per stock and session, the nearest stock future against the equity close.
FUTURES_BASIS_SQL = f"""WITH {CURRENT_ROWS},
fut AS (
    SELECT SYMBOL, "DATE", try_strptime(EXPIRY_DT, '%d-%b-%Y')::DATE AS EXPIRY, SETTLE_PR FROM fo
    WHERE INSTRUMENT = 'FUTSTK' AND SETTLE_PR > 0
),
near AS (
    SELECT SYMBOL, "DATE", EXPIRY, SETTLE_PR, row_number() OVER (
        PARTITION BY SYMBOL, "DATE" ORDER BY EXPIRY, SETTLE_PR DESC) AS k
    FROM fut WHERE EXPIRY >= "DATE"
),
bars AS (
    SELECT SYMBOL, "DATE", max(CLOSE) AS CLOSE FROM eq WHERE SERIES = 'EQ' AND CLOSE > 0
    GROUP BY SYMBOL, "DATE"
)
SELECT b.SYMBOL, b."DATE", b.CLOSE, n.EXPIRY, (n.EXPIRY - b."DATE")::INT AS days, n.SETTLE_PR,
       n.SETTLE_PR - b.CLOSE AS basis, (n.SETTLE_PR - b.CLOSE) / b.CLOSE * 100 AS basis_pct
FROM bars b JOIN near n ON b.SYMBOL = n.SYMBOL AND b."DATE" = n."DATE" AND n.k = 1"""

_CORE = "(SELECT SYMBOL FROM watchlists WHERE list_name = 'core')"

# The watchlist's newest-session bars with the nine model features present.
LATEST_SESSION_FEATURES_SQL = f"""WITH {CURRENT_ROWS},{OPEN_INTEREST},
wbars AS (
    SELECT *, round_even(TOTTRDVAL / CASE WHEN TOTTRDQTY <> 0 THEN TOTTRDQTY::DOUBLE END * 100, 0)
               / 100 + 0.0 AS VWAP
    FROM eq WHERE SYMBOL IN {_CORE}
)
SELECT b.SYMBOL, b."DATE", b.OPEN, b.HIGH, b.LOW, b.CLOSE, b.VWAP, b.TOTTRDQTY, o.CALL_OI, o.PUT_OI, o.PCR
FROM wbars b JOIN oi_ratio o ON b.SYMBOL = o.SYMBOL AND b."DATE" = o."DATE"
WHERE b."DATE" = (SELECT max("DATE") FROM wbars)
  AND b.OPEN IS NOT NULL AND b.HIGH IS NOT NULL AND b.LOW IS NOT NULL AND b.CLOSE IS NOT NULL
  AND b.VWAP IS NOT NULL AND b.TOTTRDQTY IS NOT NULL"""

# Per symbol, the longest run of consecutive sessions with the same gap label.
GAP_STREAKS_SQL = _PANEL + """
, marked AS (
    SELECT SYMBOL, GAP_LABEL, "DATE", row_number() OVER w AS pos,
           CASE WHEN GAP_LABEL = lag(GAP_LABEL) OVER w THEN 0 ELSE 1 END AS change
    FROM panel WINDOW w AS (PARTITION BY SYMBOL ORDER BY "DATE", OPEN, HIGH, LOW, CLOSE, TOTTRDQTY,
                                                         NEXT_OPEN, GAP_LABEL)
),
numbered AS (
    SELECT *, sum(change) OVER (PARTITION BY SYMBOL ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run
    FROM marked
),
runs AS (
    SELECT SYMBOL, run, min(GAP_LABEL) AS label, count(*) AS length, arg_min("DATE", pos) AS start_date
    FROM numbered GROUP BY SYMBOL, run
),
best AS (SELECT *, row_number() OVER (PARTITION BY SYMBOL ORDER BY length DESC, run) AS k FROM runs)
SELECT SYMBOL, label, length::BIGINT AS length, start_date FROM best WHERE k = 1"""

# Label mix by how many calendar days the overnight gap spans.
GAP_SPAN_PROFILE_SQL = f"""WITH {CURRENT_ROWS},{OPEN_INTEREST},{LABELLED_BARS}
SELECT (b.NEXT_DATE - b."DATE")::INT AS span_days, b.GAP_LABEL, count(*) AS rows,
       avg(abs(b.GAP_PCT)) AS mean_abs_gap_pct
FROM labelled b JOIN oi_ratio o ON b.SYMBOL = o.SYMBOL AND b."DATE" = o."DATE"
WHERE b.OPEN IS NOT NULL AND b.HIGH IS NOT NULL AND b.LOW IS NOT NULL AND b.CLOSE IS NOT NULL
  AND b.VWAP IS NOT NULL AND b.TOTTRDQTY IS NOT NULL AND b.NEXT_OPEN IS NOT NULL
  AND b.GAP IS NOT NULL AND b.GAP_PCT IS NOT NULL
GROUP BY 1, 2"""

# How next-session gaps split by put/call-ratio regime (below 0.8, above 1.2).
PCR_REGIME_OUTCOMES_SQL = _PANEL + f"""
, tagged AS (
    SELECT CASE WHEN PCR < 0.8 THEN 'low' WHEN PCR > 1.2 THEN 'high' ELSE 'neutral' END AS regime,
           GAP_LABEL FROM panel
),
regimes AS (SELECT * FROM (VALUES ('low'), ('neutral'), ('high')) AS r(regime)),
cells AS (
    SELECT r.regime, l.GAP_LABEL, (SELECT count(*) FROM tagged t
                                   WHERE t.regime = r.regime AND t.GAP_LABEL = l.GAP_LABEL) AS rows,
           (SELECT count(*) FROM tagged t WHERE t.regime = r.regime) AS regime_rows
    FROM regimes r CROSS JOIN {_LABELS}
)
SELECT regime, GAP_LABEL, rows::BIGINT AS rows,
       CASE WHEN regime_rows = 0 THEN NULL ELSE rows / regime_rows END AS share
FROM cells"""

# Label mix of the market-wide panel for flat bands of 0.1 to 1.0 percent.
LABEL_THRESHOLD_SENSITIVITY_SQL = _PANEL + f"""
, thresholds AS (SELECT i / 10 AS threshold FROM range(1, 11) t(i))
SELECT t.threshold, l.GAP_LABEL AS label, count(p.GAP_PCT)::BIGINT AS rows
FROM thresholds t CROSS JOIN {_LABELS}
LEFT JOIN panel p ON (CASE WHEN p.GAP_PCT > t.threshold THEN 'GAP_UP'
                           WHEN p.GAP_PCT < -t.threshold THEN 'GAP_DOWN' ELSE 'FLAT' END) = l.GAP_LABEL
GROUP BY t.threshold, l.GAP_LABEL"""

# The gap model's class codes: labels present in the training set, ascending.
LABEL_DICTIONARY_SQL = _PANEL + f"""
SELECT (row_number() OVER (ORDER BY GAP_LABEL) - 1)::INT AS code, GAP_LABEL AS label
FROM (SELECT DISTINCT GAP_LABEL FROM panel WHERE SYMBOL IN {_CORE})"""

# The model input: the nine features as one ordered array and the label code.
FEATURE_VECTORS_SQL = _PANEL + f"""
, train AS (SELECT * FROM panel WHERE SYMBOL IN {_CORE}),
codes AS (SELECT GAP_LABEL, (row_number() OVER (ORDER BY GAP_LABEL) - 1)::INT AS code
          FROM (SELECT DISTINCT GAP_LABEL FROM train))
SELECT SYMBOL, "DATE", [OPEN, HIGH, LOW, CLOSE, VWAP, TOTTRDQTY::DOUBLE, CALL_OI::DOUBLE,
       PUT_OI::DOUBLE, PCR] AS features, code AS label
FROM train JOIN codes USING (GAP_LABEL)"""

# Current derivatives rows as written (no NaN cleaning), for defect counts.
_RAW_FO = f"""
raw_fo AS (
    SELECT f.*, {_FILE_DATE.replace('file_name', 'f.file_name')} AS "DATE"
    FROM fo_bhav f JOIN fo_latest l ON f.file_name = l.file_name AND f.landed_at = l.landed_at
)"""

# Per current derivatives file: unknown codes, missing open interest, exact repeats.
CONTRACT_QUALITY_SQL = f"""WITH {CURRENT_ROWS},{_RAW_FO},
per_file AS (
    SELECT file_name, "DATE", count(*) AS rows,
           count(*) FILTER (WHERE INSTRUMENT IS NULL
                            OR INSTRUMENT NOT IN ('FUTIDX', 'FUTSTK', 'OPTIDX', 'OPTSTK')) AS unknown_instrument,
           count(*) FILTER (WHERE INSTRUMENT IN ('OPTIDX', 'OPTSTK')
                            AND (OPTION_TYP IS NULL OR OPTION_TYP NOT IN ('CE', 'PE'))) AS unknown_option_type,
           count(*) FILTER (WHERE OPEN_INT IS NULL) AS missing_open_interest
    FROM raw_fo GROUP BY file_name, "DATE"
),
distinct_rows AS (
    SELECT file_name, count(*) AS n FROM (
        SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_fo
    ) GROUP BY file_name
)
SELECT p.file_name, p."DATE", p.rows::BIGINT AS rows, p.unknown_instrument::BIGINT AS unknown_instrument,
       p.unknown_option_type::BIGINT AS unknown_option_type,
       p.missing_open_interest::BIGINT AS missing_open_interest, (p.rows - d.n)::BIGINT AS repeated_rows
FROM per_file p JOIN distinct_rows d USING (file_name)"""

# Equity bars whose high, low, open and close contradict each other.
PRICE_SANITY_SQL = f"""WITH {CURRENT_ROWS}
SELECT SYMBOL, "DATE", SERIES, OPEN, HIGH, LOW, CLOSE FROM eq
WHERE OPEN IS NOT NULL AND HIGH IS NOT NULL AND LOW IS NOT NULL AND CLOSE IS NOT NULL
  AND (HIGH < LOW OR HIGH < OPEN OR HIGH < CLOSE OR LOW > OPEN OR LOW > CLOSE)"""

# Daily files whose printed TIMESTAMP differs from the date in their name.
FILE_DATE_MISMATCH_SQL = f"""WITH rows AS (
    SELECT 'eq_bhav' AS source_table, file_name, TIMESTAMP FROM eq_bhav WHERE file_name LIKE '%.csv'
    UNION ALL
    SELECT 'fo_bhav', file_name, TIMESTAMP FROM fo_bhav WHERE file_name LIKE '%.csv'
),
dated AS (
    SELECT *, {_FILE_DATE} AS file_date, try_strptime(TIMESTAMP, '%d-%b-%Y')::DATE AS printed FROM rows
)
SELECT source_table, file_name, file_date, count(*)::BIGINT AS rows,
       coalesce(list_sort(list_distinct(list(printed))), []) AS printed_dates
FROM dated WHERE printed IS NULL OR printed IS DISTINCT FROM file_date
GROUP BY source_table, file_name, file_date"""

# Per symbol: bars, bars reaching the market-wide panel and why the others dropped.
DROPPED_BAR_REASONS_SQL = f"""WITH {CURRENT_ROWS},{OPEN_INTEREST},{LABELLED_BARS},
flags AS (
    SELECT b.SYMBOL, b.NEXT_OPEN IS NULL AS no_next_open, b.VWAP IS NULL AS no_vwap,
           o.SYMBOL IS NULL AS no_open_interest,
           (b.OPEN IS NULL OR b.HIGH IS NULL OR b.LOW IS NULL OR b.CLOSE IS NULL) AS missing_price
    FROM labelled b LEFT JOIN oi o ON b.SYMBOL = o.SYMBOL AND b."DATE" = o."DATE"
)
SELECT SYMBOL, count(*) AS bars,
       count(*) FILTER (WHERE NOT (no_next_open OR no_vwap OR no_open_interest OR missing_price)) AS kept,
       count(*) FILTER (WHERE no_next_open) AS no_next_open, count(*) FILTER (WHERE no_vwap) AS no_vwap,
       count(*) FILTER (WHERE no_open_interest) AS no_open_interest,
       count(*) FILTER (WHERE missing_price) AS missing_price
FROM flags GROUP BY SYMBOL"""

# Current equity rows as typed, dated bars with their volume-weighted price.
EQUITY_BAR_LOAD_SQL = f"""WITH {CURRENT_ROWS}
SELECT "DATE", SYMBOL, SERIES, OPEN, HIGH, LOW, CLOSE, TOTTRDQTY, TOTTRDVAL,
       round_even(TOTTRDVAL / CASE WHEN TOTTRDQTY <> 0 THEN TOTTRDQTY::DOUBLE END * 100, 0) / 100 + 0.0
           AS VWAP, file_name, landed_at
FROM eq"""

# Current derivatives rows, typed and dated, codes as written.
DERIVATIVE_CONTRACT_LOAD_SQL = f"""WITH {CURRENT_ROWS}
SELECT "DATE", INSTRUMENT, SYMBOL, try_strptime(EXPIRY_DT, '%d-%b-%Y')::DATE AS EXPIRY,
       CASE WHEN STRIKE_PR::VARCHAR IN ('nan', '-nan') THEN NULL ELSE STRIKE_PR END AS STRIKE_PR, OPTION_TYP, CONTRACTS,
       CASE WHEN SETTLE_PR::VARCHAR IN ('nan', '-nan') THEN NULL ELSE SETTLE_PR END AS SETTLE_PR, OPEN_INT, CHG_IN_OI,
       file_name, landed_at
FROM fo"""

# Confusion counts of the persistence forecast over the watchlist's training rows.
BASELINE_CONFUSION_SQL = _PANEL + f"""
, pairs AS (
    SELECT GAP_LABEL AS actual, lag(GAP_LABEL) OVER (
        PARTITION BY SYMBOL ORDER BY "DATE", OPEN, HIGH, LOW, CLOSE, TOTTRDQTY, NEXT_OPEN, GAP_LABEL)
        AS predicted
    FROM panel WHERE SYMBOL IN {_CORE}
),
seen AS (SELECT actual AS l FROM pairs WHERE predicted IS NOT NULL
         UNION SELECT predicted FROM pairs WHERE predicted IS NOT NULL)
SELECT a.l AS actual, p.l AS predicted,
       (SELECT count(*) FROM pairs x WHERE x.actual = a.l AND x.predicted = p.l)::BIGINT AS n
FROM seen a CROSS JOIN seen p"""

# Per watchlist entry: how much data exists for its exact symbol text.
WATCHLIST_COVERAGE_SQL = _PANEL + """
, entries AS (SELECT list_name, SYMBOL, count(*) AS entries FROM watchlists GROUP BY 1, 2),
bar_days AS (SELECT SYMBOL, count(DISTINCT "DATE") AS n FROM eq GROUP BY 1),
oi_days AS (SELECT SYMBOL, count(*) AS n FROM oi GROUP BY 1),
feature_rows AS (SELECT SYMBOL, count(*) AS n FROM panel GROUP BY 1)
SELECT e.list_name, e.SYMBOL, e.entries::BIGINT AS entries, coalesce(b.n, 0)::BIGINT AS bar_days,
       coalesce(o.n, 0)::BIGINT AS oi_days, coalesce(f.n, 0)::BIGINT AS feature_rows
FROM entries e LEFT JOIN bar_days b USING (SYMBOL) LEFT JOIN oi_days o USING (SYMBOL)
LEFT JOIN feature_rows f USING (SYMBOL)"""

# Per-class precision, recall, f1 and support of the persistence forecast.
BASELINE_CLASS_REPORT_SQL = f"""WITH conf AS ({BASELINE_CONFUSION_SQL}),
totals AS (
    SELECT l.actual AS label,
           (SELECT sum(n) FROM conf c WHERE c.actual = l.actual AND c.predicted = l.actual) AS tp,
           (SELECT sum(n) FROM conf c WHERE c.predicted = l.actual) AS predicted,
           (SELECT sum(n) FROM conf c WHERE c.actual = l.actual) AS actual
    FROM (SELECT DISTINCT actual FROM conf) l
)
SELECT label,
       CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
       CASE WHEN actual = 0 THEN 0.0 ELSE tp / actual END AS recall,
       CASE WHEN predicted + actual = 0 THEN 0.0 ELSE 2 * tp / (predicted + actual) END AS f1,
       actual::BIGINT AS support
FROM totals"""

# Accuracy and the macro and support-weighted means of the persistence forecast.
BASELINE_REPORT_SUMMARY_SQL = f"""WITH conf AS ({BASELINE_CONFUSION_SQL}),
report AS ({BASELINE_CLASS_REPORT_SQL}),
m AS (
    SELECT (SELECT sum(n) FROM conf)::DOUBLE AS rows,
           (SELECT sum(n) FILTER (WHERE actual = predicted) FROM conf) / (SELECT sum(n) FROM conf) AS accuracy,
           avg(precision) AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS macro_f1,
           sum(precision * support) / sum(support) AS weighted_precision,
           sum(recall * support) / sum(support) AS weighted_recall,
           sum(f1 * support) / sum(support) AS weighted_f1
    FROM report
)
UNPIVOT m ON rows, accuracy, macro_precision, macro_recall, macro_f1, weighted_precision,
             weighted_recall, weighted_f1 INTO NAME metric VALUE value"""

# The pre-open bias model's classes, codes and labelled training rows.
SIGNAL_MODEL_CLASSES_SQL = """
WITH distinct_signals AS (SELECT DISTINCT ON (signal_id) * FROM signals),
train AS (
    SELECT * FROM distinct_signals
    WHERE bias_label IS NOT NULL
      AND NOT coalesce(oi_change::VARCHAR IN ('nan', '-nan'), true)
      AND NOT coalesce(iv_change::VARCHAR IN ('nan', '-nan'), true)
      AND NOT coalesce(pcr::VARCHAR IN ('nan', '-nan'), true)
      AND NOT coalesce(sgx_nifty_diff::VARCHAR IN ('nan', '-nan'), true)
      AND NOT coalesce(dow_futures::VARCHAR IN ('nan', '-nan'), true)
      AND NOT coalesce(price_vs_cpr::VARCHAR IN ('nan', '-nan'), true)
)
SELECT (row_number() OVER (ORDER BY bias_label) - 1)::INT AS code, bias_label AS label,
       count(*)::BIGINT AS training_rows
FROM train GROUP BY bias_label"""

# Symbols written in several ways that differ only in case or outer spaces.
SYMBOL_TEXT_VARIANTS_SQL = """
WITH texts AS (
    SELECT SYMBOL FROM eq_bhav UNION ALL SELECT SYMBOL FROM fo_bhav
    UNION ALL SELECT SYMBOL FROM watchlists
),
normalized AS (
    SELECT SYMBOL, upper(regexp_replace(SYMBOL, '^\\s+|\\s+$', '', 'g')) AS normalized
    FROM texts WHERE SYMBOL IS NOT NULL
)
SELECT normalized, list_sort(list(DISTINCT SYMBOL)) AS variants,
       count(*) FILTER (WHERE SYMBOL <> normalized)::BIGINT AS rows
FROM normalized GROUP BY normalized HAVING count(DISTINCT SYMBOL) >= 2"""

# Symbol-sessions with more than one equity bar.
DUPLICATE_BAR_DAYS_SQL = f"""WITH {CURRENT_ROWS}
SELECT SYMBOL, "DATE", count(*)::BIGINT AS bars,
       list_sort(list(SERIES), 'ASC', 'NULLS FIRST') AS series,
       count(DISTINCT (SERIES, OPEN, HIGH, LOW, CLOSE, LAST, PREVCLOSE, TOTTRDQTY, TOTTRDVAL,
                       TIMESTAMP, TOTALTRADES, ISIN, file_name, landed_at)) = 1 AS identical
FROM eq GROUP BY SYMBOL, "DATE" HAVING count(*) >= 2"""

# Per symbol: first and last session and the weekdays without a bar.
SESSION_GAPS_SQL = f"""WITH {CURRENT_ROWS},
days AS (SELECT DISTINCT SYMBOL, "DATE" FROM eq),
spans AS (
    SELECT SYMBOL, "DATE", lag("DATE") OVER (PARTITION BY SYMBOL ORDER BY "DATE") AS prev FROM days
),
between_days AS (
    SELECT s.SYMBOL, s."DATE",
           (SELECT count(*) FROM range(s.prev + INTERVAL 1 DAY, s."DATE", INTERVAL 1 DAY) t(d)
            WHERE isodow(d) <= 5) AS span
    FROM spans s WHERE s.prev IS NOT NULL
),
per_symbol AS (
    SELECT SYMBOL, min("DATE") AS first_date, max("DATE") AS last_date, count(*) AS sessions,
           count(*) FILTER (WHERE isodow("DATE") <= 5) AS weekday_sessions
    FROM days GROUP BY SYMBOL
)
SELECT p.SYMBOL, p.first_date, p.last_date, p.sessions::BIGINT AS sessions,
       ((SELECT count(*) FROM range(p.first_date, p.last_date + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
         WHERE isodow(d) <= 5) - p.weekday_sessions)::BIGINT AS missing_weekdays,
       coalesce((SELECT max(span) FROM between_days b WHERE b.SYMBOL = p.SYMBOL), 0)::BIGINT AS longest_span
FROM per_symbol p"""

# The expected archive path per backfill weekday and segment, and whether it landed.
ARCHIVE_MANIFEST_SQL = f"""WITH calendar AS ({WEEKDAY_CALENDAR_SQL}),
expected AS (
    SELECT "DATE", 'EQUITIES' AS segment,
           'EQUITIES/' || strftime("DATE", '%Y') || '/' || upper(strftime("DATE", '%b')) || '/cm'
           || strftime("DATE", '%d') || upper(strftime("DATE", '%b')) || strftime("DATE", '%Y')
           || 'bhav.csv.zip' AS path
    FROM calendar
    UNION ALL
    SELECT "DATE", 'DERIVATIVES',
           'DERIVATIVES/' || strftime("DATE", '%Y') || '/' || upper(strftime("DATE", '%b')) || '/fo'
           || strftime("DATE", '%d') || upper(strftime("DATE", '%b')) || strftime("DATE", '%Y')
           || 'bhav.csv.zip'
    FROM calendar
)
SELECT "DATE", segment, path,
       EXISTS (SELECT 1 FROM landing_files l WHERE l.path LIKE '%/' || e.path) AS landed
FROM expected e"""

# Set-aside deliveries of both segments: why, and how many rows each holds.
LOAD_QUARANTINE_SQL = """
WITH landed AS (
    SELECT 'eq_bhav' AS segment, file_name, landed_at,
           max(landed_at) OVER (PARTITION BY file_name) AS latest
    FROM eq_bhav
    UNION ALL
    SELECT 'fo_bhav' AS segment, file_name, landed_at,
           max(landed_at) OVER (PARTITION BY file_name) AS latest
    FROM fo_bhav
),
reasons AS (
    SELECT segment, file_name, landed_at,
           CASE WHEN file_name IS NULL OR landed_at IS NULL THEN 'no file name or landing time'
                WHEN NOT file_name LIKE '%.csv' THEN 'not a .csv file'
                WHEN landed_at < latest THEN 'superseded delivery' END AS reason
    FROM landed
)
SELECT segment, file_name, landed_at, reason, count(*)::BIGINT AS rows
FROM reasons WHERE reason IS NOT NULL
GROUP BY segment, file_name, landed_at, reason"""

# The near future of every symbol and session and the gap to its own next open.
FUTURES_GAP_PANEL_SQL = f"""WITH {CURRENT_ROWS},{OPEN_INTEREST},
traded AS (
    SELECT *, try_strptime(EXPIRY_DT, '%d-%b-%Y')::DATE AS EXPIRY FROM fo
    WHERE INSTRUMENT IN ('FUTIDX', 'FUTSTK') AND OPEN > 0 AND HIGH > 0 AND LOW > 0 AND CLOSE > 0
      AND 'nan' NOT IN (OPEN::VARCHAR, HIGH::VARCHAR, LOW::VARCHAR, CLOSE::VARCHAR)
),
fut AS (
    SELECT * FROM traded QUALIFY row_number() OVER (
        PARTITION BY SYMBOL, "DATE", EXPIRY
        ORDER BY CONTRACTS DESC NULLS LAST, CLOSE DESC, OPEN DESC, HIGH DESC, LOW DESC) = 1
),
days AS (
    SELECT SYMBOL, "DATE", lead("DATE") OVER (PARTITION BY SYMBOL ORDER BY "DATE") AS next_date
    FROM (SELECT DISTINCT SYMBOL, "DATE" FROM fut)
),
near AS (
    SELECT * FROM fut WHERE EXPIRY > "DATE"
    QUALIFY row_number() OVER (PARTITION BY SYMBOL, "DATE" ORDER BY EXPIRY) = 1
),
gaps AS (
    SELECT n.SYMBOL, n."DATE", n.EXPIRY, n.OPEN, n.HIGH, n.LOW, n.CLOSE, n.CONTRACTS,
           x.OPEN AS NEXT_OPEN, x.OPEN - n.CLOSE AS GAP,
           round_even((x.OPEN - n.CLOSE) / n.CLOSE * 100 * 100, 0) / 100 + 0.0 AS GAP_PCT
    FROM near n JOIN days d ON d.SYMBOL = n.SYMBOL AND d."DATE" = n."DATE"
    LEFT JOIN fut x ON x.SYMBOL = n.SYMBOL AND x."DATE" = d.next_date AND x.EXPIRY = n.EXPIRY
)
SELECT g.*, CASE WHEN GAP_PCT > 0.3 THEN 'GAP_UP' WHEN GAP_PCT < -0.3 THEN 'GAP_DOWN'
                 WHEN GAP_PCT IS NOT NULL THEN 'FLAT' END AS GAP_LABEL, CALL_OI, PUT_OI, PCR
FROM gaps g LEFT JOIN oi_ratio o ON o."DATE" = g."DATE" AND o.SYMBOL = g.SYMBOL"""

# The latest overseas quotes up to the end of every session and the signals they give.
OVERSEAS_CUES_SQL = f"""WITH {CURRENT_ROWS},
sessions AS (SELECT DISTINCT "DATE" FROM fo),
quoted AS (
    SELECT s."DATE", q.contract, q.quoted_at, q.price
    FROM sessions s JOIN overseas_quotes q ON q.quoted_at < s."DATE" + INTERVAL 1 DAY
    WHERE q.price > 0 AND q.price::VARCHAR <> 'nan'
    QUALIFY row_number() OVER (
        PARTITION BY s."DATE", q.contract ORDER BY q.quoted_at DESC, q.quote_id DESC) = 1
),
index_future AS (
    SELECT "DATE" AS day, SETTLE_PR FROM fo
    WHERE SYMBOL = 'KITE50' AND INSTRUMENT = 'FUTIDX' AND SETTLE_PR > 0 AND SETTLE_PR::VARCHAR <> 'nan'
      AND try_strptime(EXPIRY_DT, '%d-%b-%Y')::DATE >= "DATE"
    QUALIFY row_number() OVER (
        PARTITION BY "DATE" ORDER BY try_strptime(EXPIRY_DT, '%d-%b-%Y'), SETTLE_PR DESC) = 1
)
SELECT s."DATE", a.price AS offshore_level, a.quoted_at AS offshore_at, b.price AS foreign_level,
       b.quoted_at AS foreign_at, i.SETTLE_PR AS index_level, a.price - i.SETTLE_PR AS sgx_nifty_diff,
       b.price - lag(b.price) OVER (ORDER BY s."DATE") AS dow_futures
FROM sessions s
LEFT JOIN quoted a ON a."DATE" = s."DATE" AND a.contract = 'KITE50-OFF'
LEFT JOIN quoted b ON b."DATE" = s."DATE" AND b.contract = 'NORTH30'
LEFT JOIN index_future i ON s."DATE" = i.day"""

# The strike of least payout per symbol, session and expiry: every strike against every other.
MAX_PAIN_SQL = f"""WITH chain AS ({OPTION_CHAIN_SQL}),{CURRENT_ROWS},
held AS (
    SELECT SYMBOL, "DATE", EXPIRY, STRIKE_PR, coalesce(call_oi, 0) AS c, coalesce(put_oi, 0) AS p
    FROM chain WHERE STRIKE_PR > 0 AND STRIKE_PR::VARCHAR <> 'nan'
),
payouts AS (
    SELECT s.SYMBOL, s."DATE", s.EXPIRY, s.STRIKE_PR,
           sum(k.c * greatest(s.STRIKE_PR - k.STRIKE_PR, 0) + k.p * greatest(k.STRIKE_PR - s.STRIKE_PR, 0)) AS payout
    FROM held s JOIN held k ON s.SYMBOL IS NOT DISTINCT FROM k.SYMBOL AND s."DATE" IS NOT DISTINCT FROM k."DATE"
        AND s.EXPIRY IS NOT DISTINCT FROM k.EXPIRY
    GROUP BY ALL HAVING bool_or(k.c <> 0 OR k.p <> 0)
),
least AS (
    SELECT * FROM payouts QUALIFY row_number() OVER (
        PARTITION BY SYMBOL, "DATE", EXPIRY ORDER BY round(payout, 2), STRIKE_PR) = 1
),
futures AS (
    SELECT SYMBOL, "DATE", try_strptime(EXPIRY_DT, '%d-%b-%Y')::DATE AS EXPIRY, SETTLE_PR FROM fo
    WHERE INSTRUMENT IN ('FUTIDX', 'FUTSTK') AND SETTLE_PR > 0 AND SETTLE_PR::VARCHAR <> 'nan'
)
SELECT l.SYMBOL, l."DATE", l.EXPIRY, l.STRIKE_PR AS max_pain, l.payout, f.SETTLE_PR AS forward,
       (f.SETTLE_PR - l.STRIKE_PR) / l.STRIKE_PR * 100 AS distance_pct
FROM least l LEFT JOIN futures f ON f.SYMBOL = l.SYMBOL AND f."DATE" = l."DATE" AND f.EXPIRY >= l.EXPIRY
QUALIFY row_number() OVER (
    PARTITION BY l.SYMBOL, l."DATE", l.EXPIRY ORDER BY f.EXPIRY NULLS LAST, f.SETTLE_PR DESC) = 1"""

# For each symbol the five others whose gaps correlate most, from every pair and shared session.
GAP_PEERS_SQL = f"""WITH gaps AS (
    SELECT SYMBOL, "DATE", round(GAP_PCT * 100)::HUGEINT AS g FROM ({FUTURES_GAP_PANEL_SQL}) WHERE GAP_PCT IS NOT NULL
),
sums AS (
    SELECT a.SYMBOL, b.SYMBOL AS peer, count(*) AS days, count(*) * sum(a.g * b.g) - sum(a.g) * sum(b.g) AS together,
           count(*) * sum(a.g * a.g) - sum(a.g) * sum(a.g) AS va, count(*) * sum(b.g * b.g) - sum(b.g) * sum(b.g) AS vb
    FROM gaps a JOIN gaps b ON a."DATE" = b."DATE" AND a.SYMBOL <> b.SYMBOL
    GROUP BY ALL HAVING days >= 20 AND va > 0 AND vb > 0
),
pairs AS (SELECT *, together / sqrt(va::DOUBLE * vb) AS correlation FROM sums)
SELECT SYMBOL, row_number() OVER (PARTITION BY SYMBOL ORDER BY round(correlation, 9) DESC, peer)::INT AS place,
       peer, days, correlation
FROM pairs QUALIFY place <= 5"""
