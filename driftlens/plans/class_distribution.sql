-- class_distribution: DuckDB statement of the job's result over the tables as views.
SELECT label, CAST(n_rows AS BIGINT) AS n_rows,
  CAST(row_number() OVER (ORDER BY n_rows DESC, label ASC NULLS LAST) AS BIGINT) AS rank
FROM (SELECT regexp_replace(lower(label), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS label, count(*) AS n_rows FROM frames GROUP BY 1) ORDER BY rank
