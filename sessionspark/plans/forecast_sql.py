"""Independent SQL statements of what the forecast jobs return.

DuckDB queries over the input tables; they build on the sample statements of
`session_sql` and restate the model, losses and reports with ordinary
aggregates, joins and window functions.
"""

from sessionspark.plans.session_sql import DELIVERED_BARS_CTE, SAMPLE_PARTS_CTE

# Samples (quantised x), their split, target, last input close and index.
SAMPLES_CTE = f"""{SAMPLE_PARTS_CTE},
samples AS (
  SELECT r.symbol, r.date, sp.split,
         list(CAST(CASE WHEN g.p99 = g.p1 THEN 0
                        ELSE greatest(-21, least(21, trunc(11 * r.cr / (g.p99 - g.p1)))) END AS TINYINT)
              ORDER BY r.pos) AS x,
         list(r.close ORDER BY r.pos) AS raw_x,
         t.target, t.last_price
  FROM returns r JOIN ranges g USING (symbol, date) JOIN split sp USING (symbol, date) JOIN targets t USING (symbol, date)
  GROUP BY r.symbol, r.date, sp.split, t.target, t.last_price
),
indexed AS (
  SELECT *, row_number() OVER (PARTITION BY split ORDER BY symbol, date) - 1 AS idx FROM samples
),
qs AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS q),
model AS (
  SELECT symbol, unnest(qv.qs) AS q, unnest(qv.vals) AS value, n_train FROM (
    SELECT symbol, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[] AS qs,
           quantile_cont(target, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS vals, count(*) AS n_train
    FROM samples WHERE split = 'train' GROUP BY symbol
    UNION ALL
    SELECT NULL, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[],
           quantile_cont(target, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]), count(*)
    FROM samples WHERE split = 'train'
  ) qv
),
forecasts AS (
  SELECT s.symbol, s.date, s.split, qs.q, coalesce(m.value, g.value) AS pred, s.target, s.last_price
  FROM samples s CROSS JOIN qs
  LEFT JOIN model m ON m.symbol = s.symbol AND m.q = qs.q
  LEFT JOIN (SELECT q, value FROM model WHERE symbol IS NULL) g ON g.q = qs.q
),
losses AS (
  SELECT *, greatest((q - 1) * (target - pred), q * (target - pred)) AS loss FROM forecasts
),
sample_loss AS (
  SELECT symbol, date, split, target, avg(loss) AS loss FROM losses GROUP BY symbol, date, split, target
)"""

QUANTILE_MODEL_SQL = f"WITH {SAMPLES_CTE}\nSELECT symbol, q, value, n_train FROM model\n"

QUANTILE_FORECAST_SQL = f"""WITH {SAMPLES_CTE}
SELECT symbol, date, q, pred, target FROM forecasts WHERE split = 'val'
"""

PINBALL_RAW_SQL = f"""WITH {SAMPLES_CTE}
SELECT symbol, date, q, loss FROM losses WHERE split = 'val'
"""

PINBALL_PER_SAMPLE_SQL = f"""WITH {SAMPLES_CTE}
SELECT symbol, date, loss FROM sample_loss WHERE split = 'val'
"""

PINBALL_MEAN_SQL = f"""WITH {SAMPLES_CTE}
SELECT avg(loss) AS loss, count(DISTINCT (symbol, date)) AS n FROM losses WHERE split = 'val'
"""

TRAIN_VALIDATE_SQL = f"""WITH {SAMPLES_CTE}
SELECT symbol, date, target, loss FROM sample_loss WHERE split = 'val'
"""

SAMPLE_INDEX_SQL = f"""WITH {SAMPLES_CTE}
SELECT split, idx, symbol, date FROM indexed
"""

REQUEST_LOOKUP_SQL = f"""WITH {SAMPLES_CTE},
val AS (SELECT * FROM indexed WHERE split = 'val'),
first_of_day AS (SELECT date, arg_min(idx, idx) AS idx FROM val GROUP BY date)
SELECT r.request_id,
       CASE WHEN r.symbol IS NULL THEN d.idx ELSE v.idx END AS idx,
       CASE WHEN r.symbol IS NULL THEN dv.symbol ELSE v.symbol END AS symbol_found,
       CASE WHEN r.symbol IS NULL THEN dv.target ELSE v.target END AS target
FROM lookup_requests r
LEFT JOIN val v ON r.symbol IS NOT NULL AND v.symbol = upper(trim(r.symbol)) AND v.date = r.session_date
LEFT JOIN first_of_day d ON r.symbol IS NULL AND d.date = r.session_date
LEFT JOIN val dv ON dv.idx = d.idx
"""

BATCH_EPOCH_LOSS_SQL = f"""WITH {SAMPLES_CTE},
b AS (
  SELECT floor(i.idx / 50000)::BIGINT AS batch_id, l.loss
  FROM sample_loss l JOIN indexed i USING (symbol, date) WHERE l.split = 'val'
),
per AS (SELECT batch_id, count(*) AS n, avg(loss) AS batch_loss, sum(loss) AS s FROM b GROUP BY batch_id)
SELECT batch_id, n, batch_loss, avg(batch_loss) OVER () AS epoch_loss, sum(s) OVER () / sum(n) OVER () AS sample_mean_loss
FROM per
"""

WORST_SAMPLE_SQL = f"""WITH {SAMPLES_CTE},
preds AS (SELECT symbol, date, list(pred ORDER BY q) AS pred FROM forecasts WHERE split = 'val' GROUP BY symbol, date),
cand AS (
  SELECT i.idx, l.symbol, l.date, l.loss, i.x, l.target, p.pred
  FROM sample_loss l JOIN indexed i USING (symbol, date) JOIN preds p USING (symbol, date) WHERE l.split = 'val'
)
SELECT * FROM cand ORDER BY loss DESC, idx LIMIT 1
"""

OOD_WEIGHT_SQL = f"""WITH {SAMPLES_CTE},
norms AS (SELECT symbol, date, sqrt(list_sum(list_transform(x, lambda v: CAST(v AS DOUBLE) * v))) AS norm FROM samples)
SELECT l.symbol, l.date, l.split, n.norm, n.norm > 36 AS ood,
       CASE WHEN n.norm > 36 THEN l.loss * 2 ELSE l.loss END AS weighted_loss
FROM sample_loss l JOIN norms n USING (symbol, date)
"""

FORECAST_DETAIL_SQL = f"""WITH {SAMPLES_CTE},
prices AS (
  SELECT symbol, date, last_price AS last, target + last_price AS actual, q, pred + last_price AS price
  FROM forecasts WHERE split = 'val'
)
SELECT symbol, date, last,
       max(price) FILTER (WHERE q = 0.1) AS p10,
       max(price) FILTER (WHERE q = 0.5) AS p50,
       max(price) FILTER (WHERE q = 0.9) AS p90,
       CASE WHEN last <> 0 THEN 100 * (min(price) - last) / last END AS min_change_pct,
       CASE WHEN last <> 0 THEN 100 * (median(price) - last) / last END AS median_change_pct,
       list(CASE WHEN actual <> 0 THEN 100 * (price - actual) / actual END ORDER BY q) AS err_pct
FROM prices GROUP BY symbol, date, last, actual
"""

FORECAST_RANKING_SQL = f"""WITH {SAMPLES_CTE},
perf AS (
  SELECT symbol, date, last_price, (min(pred + last_price) - last_price) / greatest(0.1, last_price) AS performance
  FROM forecasts WHERE split = 'val' GROUP BY symbol, date, last_price
)
SELECT CAST(row_number() OVER (ORDER BY performance DESC, date, symbol) AS INTEGER) AS rank,
       symbol, date, performance, last_price
FROM perf ORDER BY performance DESC, date, symbol LIMIT 15
"""

FORECAST_OVERLAY_SQL = f"""WITH {SAMPLES_CTE},
req AS (
  SELECT r.request_id, s.symbol, s.date, s.target, s.last_price
  FROM lookup_requests r JOIN samples s ON s.symbol = upper(trim(r.symbol)) AND s.date = r.session_date
  WHERE r.symbol IS NOT NULL
)
SELECT req.request_id, 'day' AS series, ss.pos, ss.close AS value
FROM req JOIN sessions ss USING (symbol, date)
UNION ALL
SELECT req.request_id, 'input', ss.pos, ss.close FROM req JOIN sessions ss USING (symbol, date) WHERE ss.pos <= 272
UNION ALL
SELECT request_id, 'actual', 292, target + last_price FROM req
UNION ALL
SELECT req.request_id, 'q' || CAST(round(f.q * 100) AS INTEGER), 292, f.pred + req.last_price
FROM req JOIN forecasts f USING (symbol, date)
"""

# The notebook preset: all symbols on the union of bar times, filled forward
# then backward per symbol across days, dates split 60/20/20.
_NOTEBOOK_STEPS = """grid AS (
  SELECT s.symbol, t.ts, CAST(t.ts AS DATE) AS date
  FROM (SELECT DISTINCT ts FROM nb_bars) t CROSS JOIN (SELECT DISTINCT symbol FROM nb_bars) s
),
joined AS (
  SELECT g.symbol, g.ts, g.date, c.close FROM grid g LEFT JOIN nb_bars c ON c.symbol = g.symbol AND c.ts = g.ts
),
filled AS (
  SELECT symbol, ts, date,
         coalesce(last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  first_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS close
  FROM joined
),
dates AS (
  SELECT date, row_number() OVER (ORDER BY date) AS rk, count(*) OVER () AS n FROM (SELECT DISTINCT date FROM grid)
),
positioned AS (
  SELECT f.*, row_number() OVER (PARTITION BY symbol, date ORDER BY ts) - 1 AS pos,
         count(*) OVER (PARTITION BY symbol, date) AS m
  FROM filled f
),
nb_samples AS (
  SELECT p.symbol, p.date,
         CASE WHEN d.rk <= floor(d.n * 0.6::DOUBLE) THEN 'train'
              WHEN d.rk <= floor(d.n * 0.8::DOUBLE) THEN 'val' ELSE 'test' END AS split,
         list(p.close ORDER BY p.pos) FILTER (WHERE p.pos < floor(p.m * 0.7::DOUBLE)) AS x,
         max(p.close) FILTER (WHERE p.pos = floor(p.m * 0.9::DOUBLE)) AS target
  FROM positioned p JOIN dates d USING (date)
  GROUP BY p.symbol, p.date, d.rk, d.n, p.m
  HAVING floor(p.m * 0.7::DOUBLE) > 0
)"""

NOTEBOOK_CTE = f"""{DELIVERED_BARS_CTE},
nb_bars AS (SELECT symbol, ts, close FROM clean),
{_NOTEBOOK_STEPS}"""

NOTEBOOK_MINUTE_SQL = f"""WITH {DELIVERED_BARS_CTE},
nb_bars AS (
  SELECT symbol, date_trunc('minute', ts) AS ts, arg_max([close], clean.ts)[1] AS close
  FROM clean GROUP BY symbol, date_trunc('minute', clean.ts)
),
{_NOTEBOOK_STEPS}
SELECT symbol, date, split, x, target FROM nb_samples
"""

NOTEBOOK_PREPARE_SQL = f"""WITH {NOTEBOOK_CTE}
SELECT symbol, date, split, x, target FROM nb_samples
"""

MEDIAN_FORECAST_SQL = f"""WITH {NOTEBOOK_CTE},
med AS (
  SELECT symbol, quantile_cont(target, 0.5) AS pred FROM nb_samples WHERE split = 'train' AND target IS NOT NULL GROUP BY symbol
),
overall AS (SELECT quantile_cont(target, 0.5) AS pred FROM nb_samples WHERE split = 'train' AND target IS NOT NULL),
scored AS (
  SELECT s.symbol, s.date, coalesce(m.pred, g.pred) AS pred, s.target
  FROM nb_samples s LEFT JOIN med m USING (symbol) CROSS JOIN overall g WHERE s.split = 'val'
)
SELECT symbol, date, pred, target, greatest(-0.5 * (target - pred), 0.5 * (target - pred)) AS loss FROM scored
"""
