-- union_all: DuckDB statement of the job's result over the tables as views.
SELECT frame_id, device_id, image_name, captured_at, received_at, firmware, ir_mode, mean_intensity, contrast, sharpness, noise_level, label FROM baseline_frames UNION ALL SELECT frame_id, device_id, image_name, captured_at, received_at, firmware, ir_mode, mean_intensity, contrast, sharpness, noise_level, label FROM frames
