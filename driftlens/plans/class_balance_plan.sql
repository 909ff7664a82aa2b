-- class_balance_plan: DuckDB statement of the job's result over the tables as views.
WITH pts AS (SELECT image_name, regexp_replace(lower(label), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS label, mean_intensity, contrast, sharpness, noise_level
  FROM labelled_images
  WHERE coalesce(isfinite(mean_intensity) AND isfinite(contrast) AND isfinite(sharpness) AND isfinite(noise_level), false)),
cls AS (SELECT label, count(*) AS n_rows FROM pts GROUP BY label)
SELECT label, CAST(n_rows AS BIGINT) AS n_rows,
  CAST((12 * (SELECT count(*) FROM pts)) // (SELECT count(*) FROM cls) AS BIGINT) AS target,
  CAST((12 * (SELECT count(*) FROM pts)) // (SELECT count(*) FROM cls) - n_rows AS BIGINT) AS to_add,
  CAST(least(3, (SELECT min(n_rows) FROM cls) - 1) AS BIGINT) AS k
FROM cls ORDER BY label
