-- drift_causes: DuckDB statement of the job's result over the tables as views.
WITH both_tables AS (
  SELECT 0 AS side, label, mean_intensity, contrast, sharpness, noise_level FROM baseline_frames
  UNION ALL
  SELECT 1 AS side, label, mean_intensity, contrast, sharpness, noise_level FROM frames
),
long AS (
  SELECT side, nullif(regexp_replace(lower(label), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS class, feature, x
  FROM both_tables UNPIVOT INCLUDE NULLS (x FOR feature IN (mean_intensity, contrast, sharpness, noise_level))
),
usable AS (SELECT * FROM long WHERE class IS NOT NULL AND coalesce(isfinite(x), false)),
counted AS (
  SELECT * FROM usable u
  WHERE EXISTS (SELECT 1 FROM usable o WHERE o.feature = u.feature AND o.class = u.class AND o.side <> u.side)
),
means AS (
  SELECT feature, class, avg(x) FILTER (WHERE side = 0) AS b, avg(x) FILTER (WHERE side = 1) AS a,
    count(*) FILTER (WHERE side = 0) AS nb, count(*) FILTER (WHERE side = 1) AS na
  FROM counted GROUP BY ALL
),
shares AS (
  SELECT *, nb / sum(nb) OVER (PARTITION BY feature) AS p, na / sum(na) OVER (PARTITION BY feature) AS q FROM means
),
effects AS (
  SELECT feature, sum((q - p) * (a + b) / 2) AS mix_effect, sum((a - b) * (p + q) / 2) AS reading_effect
  FROM shares GROUP BY feature
),
change AS (
  SELECT feature, avg(x) FILTER (WHERE side = 1) - avg(x) FILTER (WHERE side = 0) AS mean_change, count(*) AS n
  FROM counted GROUP BY feature
)
SELECT feature, mean_change, mix_effect, reading_effect, CAST(total - coalesce(n, 0) AS BIGINT) AS n_left_out
FROM (SELECT feature, count(*) AS total FROM long GROUP BY feature) LEFT JOIN change USING (feature) LEFT JOIN effects USING (feature)
