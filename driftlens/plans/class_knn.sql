-- class_knn: DuckDB statement of the job's result over the tables as views.
WITH pts AS (SELECT image_name, regexp_replace(lower(label), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS label, mean_intensity, contrast, sharpness, noise_level
  FROM labelled_images
  WHERE coalesce(isfinite(mean_intensity) AND isfinite(contrast) AND isfinite(sharpness) AND isfinite(noise_level), false)),
kk AS (SELECT least(3, min(c) - 1) AS k FROM (SELECT count(*) AS c FROM pts GROUP BY label)),
pairs AS (
  SELECT a.image_name, b.image_name AS neighbor_name,
    sqrt((a.mean_intensity - b.mean_intensity) ** 2 + (a.contrast - b.contrast) ** 2
         + (a.sharpness - b.sharpness) ** 2 + (a.noise_level - b.noise_level) ** 2) AS distance
  FROM pts a JOIN pts b ON a.label = b.label AND a.image_name <> b.image_name
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY image_name ORDER BY distance, neighbor_name) AS r FROM pairs)
SELECT image_name, CAST(r AS BIGINT) AS neighbor_rank, neighbor_name, distance
FROM ranked WHERE r <= (SELECT k FROM kk) ORDER BY image_name, r
