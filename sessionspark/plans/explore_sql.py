"""DuckDB statements of what the exploration jobs return, over the input
tables.  They rebuild the feature matrix from the sample statements of
`session_sql` and restate each statistic with ordinary aggregates."""

from sessionspark.plans.session_sql import SAMPLE_PARTS_CTE

FEATURES_CTE = f"""{SAMPLE_PARTS_CTE},
qv AS (
  SELECT r.symbol, r.date, sp.split, t.target,
         CAST(CASE WHEN g.p99 = g.p1 THEN 0
                   ELSE greatest(-21, least(21, trunc(11 * r.cr / (g.p99 - g.p1)))) END AS DOUBLE) AS v
  FROM returns r JOIN ranges g USING (symbol, date) JOIN split sp USING (symbol, date) JOIN targets t USING (symbol, date)
),
features AS (
  SELECT symbol, date, split, avg(v) AS mean, stddev_pop(v) AS std, min(v) AS min, max(v) AS max, target
  FROM qv GROUP BY symbol, date, split, target
),
train AS (SELECT * FROM features WHERE split = 'train'),
long AS (
  SELECT symbol, date, target, 'mean' AS feature, mean AS value FROM train
  UNION ALL SELECT symbol, date, target, 'std', std FROM train
  UNION ALL SELECT symbol, date, target, 'min', min FROM train
  UNION ALL SELECT symbol, date, target, 'max', max FROM train
)"""

FEATURE_CORR_SQL = f"""WITH {FEATURES_CTE},
pairs AS (
  SELECT a.feature AS f1, b.feature AS f2, a.value AS x, b.value AS y
  FROM long a JOIN long b USING (symbol, date)
),
stats AS (
  SELECT f1, f2, count(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy FROM pairs GROUP BY f1, f2
)
SELECT f1, f2,
       CASE WHEN n < 2 OR vx = 0 OR vy = 0 THEN NULL
            WHEN f1 = f2 THEN 1.0
            ELSE cxy / sqrt(vx * vy) END AS r
FROM stats
"""

FEATURE_BOXPLOT_SQL = f"""WITH {FEATURES_CTE},
q AS (
  SELECT feature, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY feature
)
SELECT q.feature, q.n, q.q1, q.median, q.q3,
       min(l.value) FILTER (WHERE l.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS low,
       max(l.value) FILTER (WHERE l.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS high,
       count(*) FILTER (WHERE l.value < q.q1 - 1.5 * (q.q3 - q.q1) OR l.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN long l USING (feature)
GROUP BY q.feature, q.n, q.q1, q.median, q.q3
"""

TARGET_HISTOGRAM_SQL = f"""WITH {FEATURES_CTE},
t AS (SELECT target FROM train WHERE target IS NOT NULL),
s AS (SELECT min(target) AS lo, max(target) AS hi, (max(target) - min(target)) / 20 AS w FROM t),
b AS (
  SELECT CASE WHEN s.w = 0 THEN 0 ELSE least(CAST(floor((t.target - s.lo) / s.w) AS INTEGER), 19) END AS bin
  FROM t, s
),
counts AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(r.bin AS INTEGER) AS bin, s.lo + r.bin * s.w AS lo, s.lo + (r.bin + 1) * s.w AS hi, coalesce(c.n, 0) AS n
FROM range(20) r(bin) CROSS JOIN s LEFT JOIN counts c ON c.bin = r.bin
WHERE s.lo IS NOT NULL
"""

TARGET_DENSITY_SQL = f"""WITH {FEATURES_CTE},
t AS (SELECT target FROM train WHERE target IS NOT NULL),
s AS (
  SELECT count(*) AS n, stddev_samp(target) * pow(count(*), -0.2) AS h, min(target) AS lo, max(target) AS hi FROM t
),
g AS (
  SELECT CAST(i AS INTEGER) AS i,
         CASE WHEN i = 199 THEN s.hi + 3 * s.h
              ELSE (s.lo - 3 * s.h) + i * (((s.hi + 3 * s.h) - (s.lo - 3 * s.h)) / 199) END AS g,
         s.n, s.h
  FROM range(200) r(i), s WHERE s.n >= 2 AND s.h > 0
)
SELECT g.i, g.g, sum(exp(-0.5 * ((g.g - t.target) / g.h) * ((g.g - t.target) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g, t GROUP BY g.i, g.g, g.n, g.h
"""

NULL_PROFILE_SQL = f"""WITH {FEATURES_CTE}
SELECT c AS "column", count(*) AS n_rows,
       count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS n_null
FROM (
  SELECT 'mean' AS c, mean AS v FROM features UNION ALL SELECT 'std', std FROM features
  UNION ALL SELECT 'min', min FROM features UNION ALL SELECT 'max', max FROM features
  UNION ALL SELECT 'target', target FROM features
) GROUP BY c
"""

FEATURE_TARGET_PAIRS_SQL = f"""WITH {FEATURES_CTE},
idx AS (SELECT symbol, date, row_number() OVER (ORDER BY symbol, date) - 1 AS idx FROM train)
SELECT i.idx, l.symbol, l.date, l.feature, l.value, l.target FROM long l JOIN idx i USING (symbol, date)
"""

NULL_CELLS_SQL = f"""WITH {FEATURES_CTE}
SELECT symbol, date, c AS "column" FROM (
  SELECT symbol, date, 'mean' AS c, mean AS v FROM features UNION ALL SELECT symbol, date, 'std', std FROM features
  UNION ALL SELECT symbol, date, 'min', min FROM features UNION ALL SELECT symbol, date, 'max', max FROM features
  UNION ALL SELECT symbol, date, 'target', target FROM features
) WHERE v IS NULL OR isnan(v)
"""
