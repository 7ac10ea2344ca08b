"""SQL statements of what the backtests return: every week rereads the whole history before it."""

from sessionspark.plans.forecast_sql import SAMPLES_CTE

_QS = "[0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]"

WALK_FORWARD_CTE = f"""{SAMPLES_CTE},
dated AS (SELECT symbol, date, target, last_price, CAST(date_trunc('week', date) AS DATE) AS week FROM samples),
own AS (
  SELECT w.symbol, w.week, quantile_cont(h.target, {_QS}) AS vals
  FROM (SELECT DISTINCT symbol, week FROM dated) w JOIN dated h ON h.symbol = w.symbol AND h.date < w.week
  GROUP BY w.symbol, w.week
),
pooled AS (
  SELECT w.week, quantile_cont(h.target, {_QS}) AS vals
  FROM (SELECT DISTINCT week FROM dated) w JOIN dated h ON h.date < w.week GROUP BY w.week
),
walked AS (
  SELECT d.*, coalesce(o.vals, p.vals) AS preds
  FROM dated d JOIN pooled p USING (week) LEFT JOIN own o ON o.symbol = d.symbol AND o.week = d.week
)"""

WALK_FORWARD_SQL = f"""WITH {WALK_FORWARD_CTE},
long AS (SELECT week, unnest({_QS}) AS q, unnest(preds) AS pred, target FROM walked)
SELECT week, q, count(*) AS n, avg(CASE WHEN target <= pred + 0.000001 THEN 1.0 ELSE 0.0 END) AS coverage,
       avg(greatest((q - 1) * (target - pred), q * (target - pred))) AS loss
FROM long GROUP BY week, q
"""

TRACK_RECORD_SQL = f"""WITH {WALK_FORWARD_CTE},
ranked AS (
  SELECT week, target / greatest(0.1, last_price) AS move,
         row_number() OVER (PARTITION BY week ORDER BY list_min(preds) / greatest(0.1, last_price) DESC, date, symbol) AS place
  FROM walked
)
SELECT week, count(*) AS n_scored, count(*) FILTER (WHERE place <= 15) AS n_picked,
       avg(move) FILTER (WHERE place <= 15) AS picked_move, avg(move) AS all_move
FROM ranked GROUP BY week
"""
