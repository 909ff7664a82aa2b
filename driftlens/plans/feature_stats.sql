-- feature_stats: DuckDB statement of the job's result over the tables as views.
WITH long AS (
  SELECT 1 AS side, 'mean_intensity' AS feature, CAST(mean_intensity AS DOUBLE) AS x FROM frames
  UNION ALL
  SELECT 1 AS side, 'contrast' AS feature, CAST(contrast AS DOUBLE) AS x FROM frames
  UNION ALL
  SELECT 1 AS side, 'sharpness' AS feature, CAST(sharpness AS DOUBLE) AS x FROM frames
  UNION ALL
  SELECT 1 AS side, 'noise_level' AS feature, CAST(noise_level AS DOUBLE) AS x FROM frames
),
feats AS (SELECT * FROM (VALUES ('mean_intensity', 0), ('contrast', 1), ('sharpness', 2), ('noise_level', 3)) t(feature, pos))
SELECT f.feature, coalesce(a.n, 0) AS n, coalesce(a.n_dropped, 0) AS n_dropped,
  a.mean, a.min, a.max, a.stddev_pop, CASE WHEN a.n > 1 THEN a.stddev_samp END AS stddev_samp
FROM feats f LEFT JOIN (
  SELECT feature, CAST(count(x) FILTER (WHERE coalesce(isfinite(x), false)) AS BIGINT) AS n,
    CAST(count(*) FILTER (WHERE NOT coalesce(isfinite(x), false)) AS BIGINT) AS n_dropped,
    avg(x) FILTER (WHERE coalesce(isfinite(x), false)) AS mean, min(x) FILTER (WHERE coalesce(isfinite(x), false)) AS min, max(x) FILTER (WHERE coalesce(isfinite(x), false)) AS max,
    stddev_pop(x) FILTER (WHERE coalesce(isfinite(x), false)) AS stddev_pop, stddev_samp(x) FILTER (WHERE coalesce(isfinite(x), false)) AS stddev_samp
  FROM long GROUP BY feature) a USING (feature)
ORDER BY f.pos
