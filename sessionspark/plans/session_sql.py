"""Independent SQL statements of what the bar, session and sample jobs return.

Each constant is a DuckDB query over the input tables registered as views
under their own names (price_bars, bar_files, ...).  They restate the rules
row by row in plain SQL — window interpolation, generated grids, ordinary
percentiles — so the tests can compare the Spark jobs, which compute the
same results with array functions in one pass, against a second formulation.
"""

# Bars of ok files with the close parsed; repeats still present.
DELIVERED_BARS_CTE = r"""
delivered AS (
  SELECT symbol, ts, CAST(ts AS DATE) AS date, month, file_id, close AS close_text,
         CASE WHEN regexp_full_match(trim(close), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(trim(close) AS DOUBLE))
              THEN TRY_CAST(trim(close) AS DOUBLE) END AS close
  FROM price_bars
  WHERE file_id IN (SELECT file_id FROM bar_files WHERE status = 'ok')
),
clean AS (
  SELECT symbol, ts, date, close, month, file_id FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY month, file_id, close_text NULLS FIRST) AS rn FROM delivered
  ) WHERE rn = 1
)"""

CLEAN_BARS_SQL = f"""
WITH {DELIVERED_BARS_CTE}
SELECT symbol, ts, date, close, month, file_id FROM clean
"""

CLOSE_PROFILE_SQL = r"""
SELECT close,
       CASE WHEN regexp_full_match(trim(close), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(trim(close) AS DOUBLE))
            THEN TRY_CAST(trim(close) AS DOUBLE) END AS close_value,
       close_value IS NOT NULL AS parsed,
       count(*) AS n_rows
FROM price_bars GROUP BY close
"""

DUPLICATE_DELIVERIES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY month, file_id, close NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY symbol, ts) AS n
  FROM price_bars
)
SELECT r.symbol, r.ts, r.n AS n_rows,
       (SELECT count(DISTINCT p.month) FROM price_bars p WHERE p.symbol = r.symbol AND p.ts = r.ts) AS n_months,
       r.month AS kept_month, r.file_id AS kept_file_id, r.close AS kept_close,
       (SELECT count(DISTINCT coalesce(p.close, chr(0) || 'null')) FROM price_bars p
         WHERE p.symbol = r.symbol AND p.ts = r.ts) > 1 AS conflict
FROM ranked r WHERE r.rn = 1 AND r.n > 1
"""

MINUTE_BARS_SQL = f"""
WITH {DELIVERED_BARS_CTE},
units AS (
  SELECT symbol, date, ts, close,
         date + to_minutes(CAST(floor((hour(ts) * 60 + minute(ts)) / 1) * 1 AS INTEGER)) AS unit_ts
  FROM clean
)
SELECT symbol, unit_ts AS ts, arg_max([close], ts)[1] AS close, count(*) AS n_quotes
FROM units GROUP BY symbol, unit_ts
"""

SESSION_SUMMARY_SQL = f"""
WITH {DELIVERED_BARS_CTE}
SELECT symbol, date, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_bars,
       count(*) FILTER (WHERE date_trunc('minute', ts) = ts
                         AND hour(ts) * 60 + minute(ts) BETWEEN 570 AND 959) AS n_grid,
       min(ts) = date + INTERVAL 570 MINUTE AND max(ts) = date + INTERVAL 959 MINUTE AS complete
FROM clean GROUP BY symbol, date
"""

# Complete sessions on the 390-minute grid, interpolated by window functions.
SESSIONS_CTE = f"""{DELIVERED_BARS_CTE},
complete AS (
  SELECT symbol, date FROM clean GROUP BY symbol, date
  HAVING min(ts) = date + INTERVAL 570 MINUTE AND max(ts) = date + INTERVAL 959 MINUTE
),
grid AS (
  SELECT c.symbol, c.date, CAST(g.pos AS INTEGER) AS pos, c.date + to_minutes(CAST(570 + g.pos AS INTEGER)) AS ts
  FROM complete c, range(390) g(pos)
),
joined AS (
  SELECT grid.*, clean.close FROM grid LEFT JOIN clean ON clean.symbol = grid.symbol AND clean.ts = grid.ts
),
neighbours AS (
  SELECT *,
    last_value(CASE WHEN close IS NOT NULL THEN pos END IGNORE NULLS) OVER before AS x0,
    last_value(close IGNORE NULLS) OVER before AS y0,
    first_value(CASE WHEN close IS NOT NULL THEN pos END IGNORE NULLS) OVER after AS x1,
    first_value(close IGNORE NULLS) OVER after AS y1
  FROM joined
  WINDOW before AS (PARTITION BY symbol, date ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         after AS (PARTITION BY symbol, date ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
sessions AS (
  SELECT symbol, date, ts, pos,
         CASE WHEN close IS NOT NULL THEN close
              WHEN x0 IS NULL THEN NULL
              WHEN x1 IS NULL THEN y0
              ELSE y0 + (y1 - y0) / (x1 - x0) * (pos - x0) END AS close
  FROM neighbours
)"""

CLEAN_SESSIONS_SQL = f"""
WITH {SESSIONS_CTE}
SELECT symbol, date, ts, pos, close FROM sessions
"""

STEP_CHANGES_SQL = f"""
WITH {SESSIONS_CTE},
firsts AS (SELECT symbol, date, close AS c0 FROM sessions WHERE pos = 0)
SELECT s.symbol, s.date, s.pos,
       CASE WHEN s.pos = 0 THEN 0.0
            ELSE s.close - lag(s.close) OVER (PARTITION BY s.symbol, s.date ORDER BY s.pos) END AS diff,
       CASE WHEN f.c0 = 0 THEN s.close - f.c0 ELSE (s.close - f.c0) / f.c0 END AS cum_return
FROM sessions s JOIN firsts f USING (symbol, date)
"""

DAY_SPLIT_SQL = f"""
WITH {SESSIONS_CTE},
days AS (SELECT DISTINCT symbol, date FROM sessions)
SELECT symbol, date, CAST(day_rank AS INTEGER) AS day_rank, CAST(n_days AS INTEGER) AS n_days,
       CASE WHEN day_rank <= floor(n_days * 0.8::DOUBLE) THEN 'train'
            WHEN day_rank <= floor(n_days * 1.0::DOUBLE) THEN 'val' ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS day_rank,
             count(*) OVER (PARTITION BY symbol) AS n_days FROM days)
"""

# Sample rows of every kept session: returns, their range, target, split.
SAMPLE_PARTS_CTE = f"""{SESSIONS_CTE},
days AS (
  SELECT symbol, date,
         row_number() OVER (PARTITION BY symbol ORDER BY date) AS day_rank,
         count(*) OVER (PARTITION BY symbol) AS n_days
  FROM (SELECT DISTINCT symbol, date FROM sessions)
),
split AS (
  SELECT symbol, date,
         CASE WHEN day_rank <= floor(n_days * 0.8::DOUBLE) THEN 'train'
              WHEN day_rank <= floor(n_days * 1.0::DOUBLE) THEN 'val' ELSE 'test' END AS split
  FROM days
),
kept AS (
  SELECT symbol, date FROM sessions WHERE pos <= 272 GROUP BY symbol, date HAVING count(close) = 273
),
inputs AS (
  SELECT s.symbol, s.date, s.pos, s.close,
         first_value(s.close) OVER (PARTITION BY s.symbol, s.date ORDER BY s.pos) AS c0
  FROM sessions s JOIN kept USING (symbol, date) WHERE s.pos <= 272
),
returns AS (
  SELECT symbol, date, pos, close, CASE WHEN c0 = 0 THEN close - c0 ELSE (close - c0) / c0 END AS cr FROM inputs
),
ranges AS (
  SELECT symbol, date, quantile_cont(cr, 0.01) AS p1, quantile_cont(cr, 0.99) AS p99 FROM returns GROUP BY symbol, date
),
targets AS (
  SELECT s.symbol, s.date,
         max(s.close) FILTER (WHERE s.pos >= 292) - max(s.close) FILTER (WHERE s.pos = 272) AS target,
         max(s.close) FILTER (WHERE s.pos = 272) AS last_price
  FROM sessions s JOIN kept USING (symbol, date) GROUP BY s.symbol, s.date
)"""

QUANTISED_SAMPLES_SQL = f"""
WITH {SAMPLE_PARTS_CTE}
SELECT r.symbol, r.date, sp.split,
       list(CAST(CASE WHEN g.p99 = g.p1 THEN 0
                      ELSE greatest(-21, least(21, trunc(11 * r.cr / (g.p99 - g.p1)))) END AS TINYINT)
            ORDER BY r.pos) AS x,
       t.target
FROM returns r JOIN ranges g USING (symbol, date) JOIN split sp USING (symbol, date) JOIN targets t USING (symbol, date)
GROUP BY r.symbol, r.date, sp.split, t.target
"""

WRAPPED_SAMPLES_SQL = f"""
WITH {SAMPLE_PARTS_CTE}
SELECT r.symbol, r.date, sp.split,
       list(CAST(CASE WHEN g.p99 = g.p1 THEN 0
                      ELSE greatest(-21, least(21,
                             ((trunc(11 * r.cr / (g.p99 - g.p1)) + 128) % 256 + 256) % 256 - 128)) END AS TINYINT)
            ORDER BY r.pos) AS x,
       t.target
FROM returns r JOIN ranges g USING (symbol, date) JOIN split sp USING (symbol, date) JOIN targets t USING (symbol, date)
GROUP BY r.symbol, r.date, sp.split, t.target
"""

RAW_SAMPLES_SQL = f"""
WITH {SAMPLE_PARTS_CTE}
SELECT r.symbol, r.date, sp.split, list(r.close ORDER BY r.pos) AS x, t.last_price, t.target
FROM returns r JOIN split sp USING (symbol, date) JOIN targets t USING (symbol, date)
GROUP BY r.symbol, r.date, sp.split, t.last_price, t.target
"""

RETURN_RANGES_SQL = f"""
WITH {SAMPLE_PARTS_CTE}
SELECT symbol, date, p1, p99, p99 = p1 AS flat FROM ranges
"""

SPLIT_SUMMARY_SQL = f"""
WITH {SAMPLE_PARTS_CTE},
samples AS (SELECT sp.* FROM split sp JOIN kept USING (symbol, date)),
names AS (SELECT * FROM (VALUES ('train'), ('val'), ('test')) v(split))
SELECT n.split, count(DISTINCT s.symbol) AS n_symbols, count(s.symbol) AS n_symbol_days
FROM names n LEFT JOIN samples s USING (split) GROUP BY n.split
"""

SAMPLE_FEATURES_SQL = f"""
WITH {SAMPLE_PARTS_CTE},
q AS (
  SELECT r.symbol, r.date, sp.split, t.target,
         CAST(CASE WHEN g.p99 = g.p1 THEN 0
                   ELSE greatest(-21, least(21, trunc(11 * r.cr / (g.p99 - g.p1)))) END AS DOUBLE) AS v
  FROM returns r JOIN ranges g USING (symbol, date) JOIN split sp USING (symbol, date) JOIN targets t USING (symbol, date)
)
SELECT symbol, date, split, avg(v) AS mean, stddev_pop(v) AS std, min(v) AS min, max(v) AS max, target
FROM q GROUP BY symbol, date, split, target
"""

SAMPLE_INDEX_SQL = f"""
WITH {SAMPLE_PARTS_CTE}
SELECT sp.split, row_number() OVER (PARTITION BY sp.split ORDER BY sp.symbol, sp.date) - 1 AS idx, sp.symbol, sp.date
FROM split sp JOIN kept USING (symbol, date)
"""

QUARANTINE_SQL = r"""
SELECT p.symbol, p.ts, p.close, p.month, p.file_id,
       CASE WHEN coalesce(f.status, '') <> 'ok' THEN 'file_not_ok' ELSE 'bad_close' END AS reason
FROM price_bars p LEFT JOIN bar_files f USING (file_id)
WHERE coalesce(f.status, '') <> 'ok'
   OR NOT (regexp_full_match(trim(p.close), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND coalesce(isfinite(TRY_CAST(trim(p.close) AS DOUBLE)), false))
   OR p.close IS NULL
"""

SESSION_COUNTS_SQL = f"""
WITH {DELIVERED_BARS_CTE},
s AS (
  SELECT min(ts) = date + INTERVAL 570 MINUTE AND max(ts) = date + INTERVAL 959 MINUTE AS complete
  FROM clean GROUP BY symbol, date
)
SELECT count(*) AS n_seen, count(*) FILTER (WHERE complete) AS n_complete,
       count(*) FILTER (WHERE NOT complete) AS n_dropped
FROM s
"""

DELIVERY_AUDIT_SQL = r"""
WITH bars AS (
  SELECT p.*, regexp_full_match(trim(p.close), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(p.close) AS DOUBLE)) AS parsed
  FROM price_bars p
),
files AS (SELECT file_id FROM bar_files UNION SELECT file_id FROM price_bars)
SELECT i.file_id, f.status, f.n_rows AS listed_rows, count(b.file_id) AS delivered_rows,
       count(b.file_id) FILTER (WHERE parsed IS NOT TRUE) AS bad_close,
       CASE WHEN f.file_id IS NOT NULL THEN count(b.file_id) FILTER (WHERE b.symbol <> f.symbol) END AS other_symbol,
       CASE WHEN f.file_id IS NOT NULL
            THEN count(b.file_id) FILTER (WHERE strftime(b.ts, '%Y-%m') <> f.month) END AS other_month,
       coalesce(f.status = 'ok' AND count(b.file_id) > 0 AND coalesce(f.n_rows = count(b.file_id), true), false) AS whole
FROM files i LEFT JOIN bar_files f ON f.file_id = i.file_id LEFT JOIN bars b ON b.file_id = i.file_id
GROUP BY i.file_id, f.file_id, f.status, f.n_rows
"""

HISTORY_COVERAGE_SQL = f"""
WITH {DELIVERED_BARS_CTE},
days AS (SELECT symbol, date, min(ts) AS first_ts, max(ts) AS last_ts FROM clean GROUP BY symbol, date),
spans AS (SELECT symbol, min(date) AS first, max(date) AS last FROM days GROUP BY symbol),
market AS (SELECT DISTINCT date FROM days),
listed AS (SELECT symbol, month, bool_or(status = 'ok') AS delivered FROM bar_files GROUP BY symbol, month),
judged AS (
  SELECT l.symbol, l.month, m.date,
         CASE WHEN m.date IS NULL THEN NULL
              WHEN d.first_ts = m.date + INTERVAL '570 minutes' AND d.last_ts = m.date + INTERVAL '959 minutes' THEN 'clean'
              WHEN d.date IS NULL AND NOT l.delivered THEN 'not_downloaded'
              WHEN d.date IS NULL AND (s.first IS NULL OR m.date < s.first OR m.date > s.last) THEN 'unlisted'
              WHEN d.date IS NULL THEN 'no_bars'
              WHEN d.first_ts < m.date + INTERVAL '570 minutes' OR d.last_ts > m.date + INTERVAL '959 minutes' THEN 'extra_hours'
              WHEN d.first_ts > m.date + INTERVAL '570 minutes' THEN 'late_start'
              ELSE 'early_end' END AS kind
  FROM listed l LEFT JOIN market m ON strftime(m.date, '%Y-%m') = l.month
  LEFT JOIN days d ON d.symbol = l.symbol AND d.date = m.date LEFT JOIN spans s ON s.symbol = l.symbol
)
SELECT symbol, month, count(date) AS market_days,
       count(*) FILTER (WHERE kind = 'clean') AS clean, count(*) FILTER (WHERE kind = 'not_downloaded') AS not_downloaded,
       count(*) FILTER (WHERE kind = 'unlisted') AS unlisted, count(*) FILTER (WHERE kind = 'no_bars') AS no_bars,
       count(*) FILTER (WHERE kind = 'extra_hours') AS extra_hours, count(*) FILTER (WHERE kind = 'late_start') AS late_start,
       count(*) FILTER (WHERE kind = 'early_end') AS early_end
FROM judged GROUP BY symbol, month
"""

COMOVEMENT_SQL = f"""
WITH grid AS ({CLEAN_SESSIONS_SQL}),
steps AS (SELECT symbol, date, pos, close, lag(close) OVER (PARTITION BY symbol, date ORDER BY pos) AS before FROM grid),
moves AS (SELECT symbol, date, pos, (close - before) / before AS x FROM steps WHERE close IS NOT NULL AND before <> 0)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(DISTINCT a.date) AS n_days, count(*) AS n,
       CASE WHEN count(*) > 1 AND min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS r
FROM moves a JOIN moves b ON a.date = b.date AND a.pos = b.pos AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
"""
