-- table_overview: DuckDB statement of the job's result over the tables as views.
SELECT CAST((SELECT count(*) FROM frames) AS BIGINT) AS n_rows, CAST(12 AS BIGINT) AS n_columns,
  ['frame_id', 'device_id', 'image_name', 'captured_at', 'received_at', 'firmware', 'ir_mode', 'mean_intensity',
   'contrast', 'sharpness', 'noise_level', 'label'] AS column_names,
  (SELECT list(frame_id ORDER BY frame_id) FROM (SELECT frame_id FROM frames ORDER BY frame_id NULLS LAST LIMIT 5)) AS first_frame_ids
