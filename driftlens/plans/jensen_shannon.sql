-- jensen_shannon: DuckDB statement of the job's result over the tables as views.
WITH cat AS (
  SELECT 0 AS side, 'label' AS col, regexp_replace(lower(label), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS value FROM baseline_frames
  UNION ALL SELECT 0, 'firmware', firmware FROM baseline_frames
  UNION ALL SELECT 0, 'ir_mode', CAST(ir_mode AS VARCHAR) FROM baseline_frames
  UNION ALL SELECT 1, 'label', regexp_replace(lower(label), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') FROM frames
  UNION ALL SELECT 1, 'firmware', firmware FROM frames
  UNION ALL SELECT 1, 'ir_mode', CAST(ir_mode AS VARCHAR) FROM frames
),
cols AS (SELECT * FROM (VALUES ('label', 0), ('firmware', 1), ('ir_mode', 2)) t(col, pos)),
cc AS (SELECT col, value, count(*) FILTER (WHERE side = 0) AS cb, count(*) FILTER (WHERE side = 1) AS cc
       FROM cat WHERE value IS NOT NULL GROUP BY col, value),
tot AS (SELECT c.col, c.pos, coalesce(t.n, 0) AS n, coalesce(t.m, 0) AS m, coalesce(t.n_dropped, 0) AS n_dropped
        FROM cols c LEFT JOIN (SELECT col, count(*) FILTER (WHERE side = 0 AND value IS NOT NULL) AS n,
               count(*) FILTER (WHERE side = 1 AND value IS NOT NULL) AS m,
               count(*) FILTER (WHERE value IS NULL) AS n_dropped FROM cat GROUP BY col) t USING (col)),
js AS (SELECT c.col,
         sum(CASE WHEN c.cb > 0 THEN (c.cb / t.n) * ln((c.cb / t.n) / ((c.cb / t.n + c.cc / t.m) / 2)) ELSE 0 END) AS kl_p,
         sum(CASE WHEN c.cc > 0 THEN (c.cc / t.m) * ln((c.cc / t.m) / ((c.cb / t.n + c.cc / t.m) / 2)) ELSE 0 END) AS kl_q
       FROM cc c JOIN tot t USING (col) WHERE t.n > 0 AND t.m > 0 GROUP BY c.col)
SELECT t.col AS "column", CAST(t.n AS BIGINT) AS n, CAST(t.m AS BIGINT) AS m,
  CASE WHEN t.n > 0 AND t.m > 0 THEN sqrt(greatest((js.kl_p + js.kl_q) / 2, 0)) END AS js_distance,
  coalesce(CASE WHEN t.n > 0 AND t.m > 0 THEN sqrt(greatest((js.kl_p + js.kl_q) / 2, 0)) END >= 0.1, false) AS drift_detected,
  CASE WHEN t.n > 0 AND t.m > 0 THEN 'ok' ELSE 'insufficient_data' END AS status,
  CAST(t.n_dropped AS BIGINT) AS n_dropped
FROM tot t LEFT JOIN js USING (col) ORDER BY t.pos
