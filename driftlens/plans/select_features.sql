-- select_features: DuckDB statement of the job's result over the tables as views.
SELECT mean_intensity, contrast, sharpness, noise_level, label FROM frames
