-- clip_features: DuckDB statement of the job's result over the tables as views.
SELECT frame_id, device_id, image_name, captured_at, received_at, firmware, ir_mode,
  CASE WHEN mean_intensity IS NULL OR isnan(mean_intensity) THEN mean_intensity WHEN mean_intensity <= 0 THEN 0.0 ELSE mean_intensity END AS mean_intensity, CASE WHEN contrast IS NULL OR isnan(contrast) THEN contrast WHEN contrast <= 0 THEN 0.0 ELSE contrast END AS contrast, CASE WHEN sharpness IS NULL OR isnan(sharpness) THEN sharpness WHEN sharpness <= 0 THEN 0.0 ELSE sharpness END AS sharpness, CASE WHEN noise_level IS NULL OR isnan(noise_level) THEN noise_level WHEN noise_level <= 0 THEN 0.0 ELSE noise_level END AS noise_level, label
FROM frames
