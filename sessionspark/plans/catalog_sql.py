"""DuckDB statements of what the catalogue jobs return (as-of 2025-01-01)."""

SYMBOL_UNIVERSE_SQL = """
SELECT list_name, CAST(generate_subscripts(symbols, 1) - 1 AS INTEGER) AS position, unnest(symbols) AS symbol
FROM ticker_lists
"""

CACHE_FILE_NAMES_SQL = """
SELECT file_id,
       symbol || '_' || bar_interval || '_' || month || '.parquet' AS monthly_name,
       symbol || '_combined.parquet' AS combined_name,
       coalesce(regexp_extract(path, '[^/]*$') = symbol || '_' || bar_interval || '_' || month || '.parquet', false)
         AS path_matches
FROM bar_files
"""

FRESH_FILES_SQL = """
SELECT file_id, symbol, month,
       CAST(floor(epoch_us(TIMESTAMP '2025-01-01 00:00:00' - fetched_at) / 86400000000.0) AS BIGINT) AS age_days
FROM bar_files
WHERE fetched_at > TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 10000 DAY
"""

BACKFILL_WORKLIST_SQL = """
WITH universe AS (
  SELECT DISTINCT unnest(symbols) AS symbol FROM ticker_lists WHERE list_name = 'symbols'
),
months AS (
  SELECT strftime(m, '%Y-%m') AS month
  FROM generate_series(DATE '2006-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(m)
),
covered AS (
  SELECT symbol, month FROM bar_files
  WHERE bar_interval = '1min' AND status = 'ok'
    AND fetched_at > TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 10000 DAY
)
SELECT u.symbol, m.month FROM universe u, months m
WHERE u.symbol IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM covered c WHERE c.symbol = u.symbol AND c.month = m.month)
"""
