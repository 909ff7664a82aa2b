-- csv_sink: DuckDB statement of the job's result over the tables as views.
-- The CSV round trip returns every frames row unchanged, except that an empty
-- string may come back as NULL.
SELECT frame_id, device_id, NULLIF(image_name, '') AS image_name, captured_at, received_at,
  NULLIF(firmware, '') AS firmware, ir_mode, mean_intensity, contrast, sharpness, noise_level,
  NULLIF(label, '') AS label
FROM frames
