-- masked_update: DuckDB statement of the job's result over the tables as views.
SELECT frame_id, device_id, image_name, captured_at, received_at, firmware, ir_mode,
  CASE WHEN regexp_replace(lower(label), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = 'dark' THEN mean_intensity * 0.8 ELSE mean_intensity END AS mean_intensity,
  CASE WHEN regexp_replace(lower(label), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = 'noisy' THEN contrast + 15 ELSE contrast END AS contrast,
  sharpness,
  CASE WHEN noise_level > 4000 AND NOT isnan(noise_level) THEN 4000.0 ELSE noise_level END AS noise_level,
  label
FROM frames
