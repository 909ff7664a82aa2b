-- feature_drift_scores: DuckDB statement of the job's result over the tables as views.
WITH long AS (
  SELECT 0 AS side, 'mean_intensity' AS feature, CAST(mean_intensity AS DOUBLE) AS x FROM baseline_frames
  UNION ALL
  SELECT 0 AS side, 'contrast' AS feature, CAST(contrast AS DOUBLE) AS x FROM baseline_frames
  UNION ALL
  SELECT 0 AS side, 'sharpness' AS feature, CAST(sharpness AS DOUBLE) AS x FROM baseline_frames
  UNION ALL
  SELECT 0 AS side, 'noise_level' AS feature, CAST(noise_level AS DOUBLE) AS x FROM baseline_frames
  UNION ALL
  SELECT 1 AS side, 'mean_intensity' AS feature, CAST(mean_intensity AS DOUBLE) AS x FROM frames
  UNION ALL
  SELECT 1 AS side, 'contrast' AS feature, CAST(contrast AS DOUBLE) AS x FROM frames
  UNION ALL
  SELECT 1 AS side, 'sharpness' AS feature, CAST(sharpness AS DOUBLE) AS x FROM frames
  UNION ALL
  SELECT 1 AS side, 'noise_level' AS feature, CAST(noise_level AS DOUBLE) AS x FROM frames
),
feats AS (SELECT * FROM (VALUES ('mean_intensity', 0), ('contrast', 1), ('sharpness', 2), ('noise_level', 3)) t(feature, pos)),
summ AS (
  SELECT feature,
    count(*) FILTER (WHERE side = 0 AND coalesce(isfinite(x), false)) AS n,
    count(*) FILTER (WHERE side = 1 AND coalesce(isfinite(x), false)) AS m,
    count(*) FILTER (WHERE NOT coalesce(isfinite(x), false)) AS n_dropped,
    min(x) FILTER (WHERE coalesce(isfinite(x), false)) AS lo,
    max(x) FILTER (WHERE coalesce(isfinite(x), false)) AS hi,
    stddev_pop(x) FILTER (WHERE side = 0 AND coalesce(isfinite(x), false)) AS std_base
  FROM long GROUP BY feature
),
s AS (
  SELECT f.feature, f.pos, coalesce(n, 0) AS n, coalesce(m, 0) AS m, coalesce(n_dropped, 0) AS n_dropped,
         lo, hi, std_base,
         CASE WHEN coalesce(n, 0) > 0 AND coalesce(m, 0) > 0 THEN 'ok' ELSE 'insufficient_data' END AS status
  FROM feats f LEFT JOIN summ USING (feature)
),
vc AS (
  SELECT feature, x, count(*) FILTER (WHERE side = 0) AS cb, count(*) FILTER (WHERE side = 1) AS cc
  FROM long WHERE coalesce(isfinite(x), false) GROUP BY feature, x
),
cdf AS (
  SELECT v.feature, v.x,
    sum(v.cb) OVER w / s.n AS fb, sum(v.cc) OVER w / s.m AS fc,
    lead(v.x) OVER (PARTITION BY v.feature ORDER BY v.x) AS next_x
  FROM vc v JOIN s USING (feature)
  WINDOW w AS (PARTITION BY v.feature ORDER BY v.x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
d AS (
  SELECT feature, max(abs(fb - fc)) AS ks, sum(abs(fb - fc) * coalesce(next_x - x, 0)) AS w FROM cdf GROUP BY feature
),
k AS (
  SELECT s.*, d.ks, d.w,
    (sqrt(s.n * s.m / (s.n + s.m)) + 0.12 + 0.11 / sqrt(s.n * s.m / (s.n + s.m))) * d.ks AS lam
  FROM s LEFT JOIN d USING (feature)
),
kp AS (
  SELECT *,
    CASE WHEN status <> 'ok' THEN NULL
         WHEN lam < 0.2 THEN 1.0
         ELSE least(greatest(2 * list_sum(list_transform(range(1, 101),
              lambda j: CASE WHEN j % 2 = 1 THEN 1.0 ELSE -1.0 END * exp(-2.0 * j * j * lam * lam))), 0.0), 1.0)
    END AS p_value
  FROM k
),
edges AS (
  SELECT feature, lo, hi FROM s WHERE n > 0 AND m > 0
),
binned AS (
  SELECT v.feature, v.cb, v.cc,
    (SELECT count(*) FROM range(1, 10) r(i) WHERE CAST(i AS DOUBLE) * ((e.hi - e.lo) / 10.0) + e.lo <= v.x) AS bin
  FROM vc v JOIN edges e USING (feature)
),
counts AS (SELECT feature, bin, sum(cb) AS count_base, sum(cc) AS count_cur FROM binned GROUP BY feature, bin),
hist AS (
  SELECT e.feature, b.bin,
    CAST(b.bin AS DOUBLE) * ((e.hi - e.lo) / 10.0) + e.lo AS lower,
    CAST(b.bin + 1 AS DOUBLE) * ((e.hi - e.lo) / 10.0) + e.lo AS upper,
    coalesce(c.count_base, 0) AS count_base, coalesce(c.count_cur, 0) AS count_cur
  FROM edges e CROSS JOIN range(0, 10) b(bin)
  LEFT JOIN counts c ON c.feature = e.feature AND c.bin = b.bin
),
psi_t AS (
  SELECT h.feature, sum(((h.count_cur + 1e-6) / s.m - (h.count_base + 1e-6) / s.n)
                        * ln(((h.count_cur + 1e-6) / s.m) / ((h.count_base + 1e-6) / s.n))) AS psi
  FROM hist h JOIN s USING (feature) GROUP BY h.feature
)
SELECT feature, CAST(n AS BIGINT) AS n, CAST(m AS BIGINT) AS m,
  CASE WHEN status = 'ok' THEN ks END AS ks_statistic, p_value, coalesce(p_value < 0.05, false) AS ks_drift,
  psi, CASE WHEN psi IS NULL THEN NULL WHEN psi > 0.2 THEN 'critical' WHEN psi > 0.1 THEN 'warning' ELSE 'none' END AS severity,
  CASE WHEN status = 'ok' THEN w / greatest(std_base, 0.001) END AS wasserstein_normed,
  status, CAST(n_dropped AS BIGINT) AS n_dropped
FROM (SELECT kp.*, CASE WHEN kp.status = 'ok' THEN psi_t.psi END AS psi FROM kp LEFT JOIN psi_t USING (feature))
ORDER BY pos
