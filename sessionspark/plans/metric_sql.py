"""DuckDB statements of what the metric-log jobs return, over the raw
metric_log table.  The publish gate is restated as a recursive CTE that walks
each run's checks in step order."""

METRIC_LONG_CTE = """
named AS (
  SELECT version, step, value, logged_at,
         CASE WHEN position('/' IN metric) > 0 THEN split_part(metric, '/', 1) ELSE metric END AS title,
         CASE WHEN position('/' IN metric) > 0 THEN substr(metric, position('/' IN metric) + 1) ELSE metric END AS series
  FROM metric_log WHERE value IS NOT NULL
),
long AS (
  SELECT *, CASE WHEN title = series THEN title ELSE title || '/' || series END AS metric FROM named
  QUALIFY row_number() OVER (PARTITION BY version, step, title, series ORDER BY logged_at DESC, value DESC) = 1
),
curves AS (
  SELECT version, step,
         coalesce(max(value) FILTER (WHERE metric = 'loss/train'), max(value) FILTER (WHERE metric = 'train_loss')) AS train_loss,
         coalesce(max(value) FILTER (WHERE metric = 'loss/val'), max(value) FILTER (WHERE metric = 'val_loss')) AS val_loss
  FROM long WHERE metric IN ('loss/train', 'train_loss', 'loss/val', 'val_loss')
  GROUP BY version, step
),
checks AS (
  SELECT version, step, val_loss FROM curves WHERE isfinite(val_loss)
)"""

METRIC_LONG_SQL = f"""WITH {METRIC_LONG_CTE}
SELECT version, step, title, series, value, logged_at FROM long
"""

METRIC_CURVES_SQL = f"""WITH {METRIC_LONG_CTE}
SELECT version, step, train_loss, val_loss,
       CASE WHEN isfinite(train_loss) AND train_loss > 0 THEN log10(train_loss) END AS log_train,
       CASE WHEN isfinite(val_loss) AND val_loss > 0 THEN log10(val_loss) END AS log_val
FROM curves
"""

METRIC_VERSIONS_SQL = """
SELECT version, count(*) AS n_rows,
       CAST(row_number() OVER (ORDER BY version DESC) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY version DESC) = 1 AS is_latest
FROM metric_log GROUP BY version
"""

BEST_CHECKPOINTS_SQL = f"""WITH {METRIC_LONG_CTE}
SELECT version, CAST(rank AS INTEGER) AS rank, step, val_loss FROM (
  SELECT *, row_number() OVER (PARTITION BY version ORDER BY val_loss, step) AS rank FROM checks
) WHERE rank <= 3
"""

EARLY_STOP_SQL = f"""WITH {METRIC_LONG_CTE},
seq AS (
  SELECT *, row_number() OVER w AS n,
         min(val_loss) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min
  FROM checks WINDOW w AS (PARTITION BY version ORDER BY step)
),
imp AS (
  SELECT *, max(CASE WHEN prev_min IS NULL OR val_loss < prev_min THEN n END)
              OVER (PARTITION BY version ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_imp
  FROM seq
),
stops AS (
  SELECT version, min(step) FILTER (WHERE n - last_imp >= 150) AS stop_step FROM imp GROUP BY version
)
SELECT s.version, s.stop_step,
       arg_min(c.step, (c.val_loss, c.step)) AS best_step, min(c.val_loss) AS best_loss
FROM stops s JOIN checks c ON c.version = s.version AND (s.stop_step IS NULL OR c.step <= s.stop_step)
GROUP BY s.version, s.stop_step
"""

PUBLISH_GATE_SQL = f"""WITH RECURSIVE {METRIC_LONG_CTE},
ordered AS (
  SELECT version, step, val_loss, row_number() OVER (PARTITION BY version ORDER BY step) AS n
  FROM checks WHERE step > 1000
),
walk AS (
  SELECT version, n, step, val_loss, 'infinity'::DOUBLE AS best_before,
         CASE WHEN 'infinity'::DOUBLE > 1.05 * val_loss OR step % 500 = 0 THEN least('infinity'::DOUBLE, val_loss)
              ELSE 'infinity'::DOUBLE END AS best_after,
         'infinity'::DOUBLE > 1.05 * val_loss OR step % 500 = 0 AS fired
  FROM ordered WHERE n = 1
  UNION ALL
  SELECT o.version, o.n, o.step, o.val_loss, w.best_after,
         CASE WHEN w.best_after > 1.05 * o.val_loss OR o.step % 500 = 0 THEN least(w.best_after, o.val_loss)
              ELSE w.best_after END,
         w.best_after > 1.05 * o.val_loss OR o.step % 500 = 0
  FROM walk w JOIN ordered o ON o.version = w.version AND o.n = w.n + 1
)
SELECT version, step, val_loss, best_before FROM walk WHERE fired
"""

RUN_SUMMARY_SQL = f"""WITH {METRIC_LONG_CTE}
SELECT version, max(step) AS final_step,
       coalesce(arg_max(value, step) FILTER (WHERE metric IN ('loss/val', 'val_loss')), 0) AS last_val_loss,
       coalesce(arg_max(value, step) FILTER (WHERE metric IN ('loss/train', 'train_loss')), 0) AS last_train_loss
FROM long GROUP BY version
"""
