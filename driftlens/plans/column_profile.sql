-- column_profile: DuckDB statement of the job's result over the tables as views.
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
prof AS (
  SELECT feature AS col, count(*) FILTER (WHERE side = 0 AND coalesce(isfinite(x), false)) AS n,
    count(*) FILTER (WHERE side = 1 AND coalesce(isfinite(x), false)) AS m,
    count(DISTINCT x) FILTER (WHERE side = 0 AND coalesce(isfinite(x), false)) AS n_distinct, false AS is_label
  FROM long GROUP BY feature
  UNION ALL
  SELECT 'label', count(*) FILTER (WHERE side = 0 AND v IS NOT NULL), count(*) FILTER (WHERE side = 1 AND v IS NOT NULL),
    count(DISTINCT v) FILTER (WHERE side = 0 AND v IS NOT NULL), true
  FROM (SELECT 0 AS side, regexp_replace(lower(label), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS v FROM baseline_frames UNION ALL SELECT 1, regexp_replace(lower(label), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') FROM frames)
),
cols AS (SELECT * FROM (VALUES ('mean_intensity', 0), ('contrast', 1), ('sharpness', 2), ('noise_level', 3), ('label', 4)) t(col, pos))
SELECT c.col AS "column", CAST(coalesce(p.n, 0) AS BIGINT) AS n, CAST(coalesce(p.m, 0) AS BIGINT) AS m,
  CAST(coalesce(p.n_distinct, 0) AS BIGINT) AS n_distinct,
  CASE WHEN NOT coalesce(p.is_label, c.col = 'label') AND coalesce(p.n_distinct, 0) > 5 THEN 'numeric' ELSE 'categorical' END AS kind,
  CASE WHEN coalesce(p.n, 0) <= 1000 THEN
         CASE WHEN NOT coalesce(p.is_label, c.col = 'label') AND coalesce(p.n_distinct, 0) > 5 THEN 'ks'
              WHEN coalesce(p.n_distinct, 0) = 2 THEN 'z' ELSE 'chisquare' END
       ELSE CASE WHEN NOT coalesce(p.is_label, c.col = 'label') AND coalesce(p.n_distinct, 0) > 5 THEN 'wasserstein'
                 ELSE 'jensenshannon' END END AS method
FROM cols c LEFT JOIN prof p USING (col) ORDER BY c.pos
