-- confusion_matrix: DuckDB statement of the job's result over the tables as views.
WITH conf AS (SELECT label, CASE WHEN mean_intensity < 70 THEN 'dark' WHEN contrast > 60 THEN 'noisy'
            WHEN sharpness > 500 THEN 'clear' ELSE 'blur' END AS prediction, count(*) AS n_rows FROM (SELECT regexp_replace(lower(label), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS label, mean_intensity, contrast, sharpness, noise_level FROM holdout_frames
   WHERE regexp_replace(lower(label), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IS NOT NULL AND regexp_replace(lower(label), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
     AND coalesce(isfinite(mean_intensity) AND isfinite(contrast) AND isfinite(sharpness) AND isfinite(noise_level), false)) GROUP BY 1, 2) SELECT label, prediction, CAST(n_rows AS BIGINT) AS n_rows FROM conf ORDER BY 1, 2
