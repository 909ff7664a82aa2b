-- classification_metrics: DuckDB statement of the job's result over the tables as views.
WITH conf AS (SELECT label, CASE WHEN mean_intensity < 70 THEN 'dark' WHEN contrast > 60 THEN 'noisy'
            WHEN sharpness > 500 THEN 'clear' ELSE 'blur' END AS prediction, count(*) AS n_rows FROM (SELECT regexp_replace(lower(label), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS label, mean_intensity, contrast, sharpness, noise_level FROM holdout_frames
   WHERE regexp_replace(lower(label), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IS NOT NULL AND regexp_replace(lower(label), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
     AND coalesce(isfinite(mean_intensity) AND isfinite(contrast) AND isfinite(sharpness) AND isfinite(noise_level), false)) GROUP BY 1, 2), per AS (
  SELECT cls AS label, coalesce(t.support, 0) AS support, coalesce(p.predicted, 0) AS predicted, coalesce(tp.tp, 0) AS tp,
    CASE WHEN coalesce(p.predicted, 0) > 0 THEN coalesce(tp.tp, 0) / p.predicted ELSE 0 END AS precision,
    CASE WHEN coalesce(t.support, 0) > 0 THEN coalesce(tp.tp, 0) / t.support ELSE 0 END AS recall
  FROM (SELECT label AS cls FROM conf UNION SELECT prediction FROM conf) k
  LEFT JOIN (SELECT label AS cls, sum(n_rows) AS support FROM conf GROUP BY 1) t USING (cls)
  LEFT JOIN (SELECT prediction AS cls, sum(n_rows) AS predicted FROM conf GROUP BY 1) p USING (cls)
  LEFT JOIN (SELECT label AS cls, n_rows AS tp FROM conf WHERE label = prediction) tp USING (cls)
),
per2 AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM per)
SELECT CAST(sum(support) AS BIGINT) AS n, sum(tp) / sum(support) AS accuracy, sum(f1 * support) / sum(support) AS f1_weighted FROM per2
