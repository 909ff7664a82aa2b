-- mean_shift: DuckDB statement of the job's result over the tables as views.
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
feats AS (SELECT * FROM (VALUES ('mean_intensity', 0), ('contrast', 1), ('sharpness', 2), ('noise_level', 3)) t(feature, pos))
SELECT feature, mb AS mean_base, mc AS mean_cur,
  100 * (mc - mb) / (mb + 1e-9) AS shift_pct
FROM (SELECT f.feature, f.pos,
        CASE WHEN a.mb IS NOT NULL AND a.mc IS NOT NULL THEN a.mb END AS mb,
        CASE WHEN a.mb IS NOT NULL AND a.mc IS NOT NULL THEN a.mc END AS mc
      FROM feats f LEFT JOIN (
        SELECT feature, avg(x) FILTER (WHERE side = 0 AND coalesce(isfinite(x), false)) AS mb,
                        avg(x) FILTER (WHERE side = 1 AND coalesce(isfinite(x), false)) AS mc
        FROM long GROUP BY feature) a USING (feature))
ORDER BY pos
