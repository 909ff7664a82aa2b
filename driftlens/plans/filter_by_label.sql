-- filter_by_label: DuckDB statement of the job's result over the tables as views.
SELECT frame_id, device_id, image_name, captured_at, received_at, firmware, ir_mode, mean_intensity, contrast, sharpness, noise_level, label FROM frames WHERE regexp_replace(lower(label), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('blur', 'dark')
