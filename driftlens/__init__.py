"""driftlens: data-drift monitoring for camera frame tables on Apache Spark.

The package compares a current table of frame features with a baseline table,
scores drift per feature and per column, votes on retraining, retrains and
evaluates an MLlib forest, balances and perturbs tables for robustness tests,
and watches landing folders with Structured Streaming. Every operator takes and
returns DataFrames; nothing but small summaries reaches the Spark driver.
"""

FEATURES = ("mean_intensity", "contrast", "sharpness", "noise_level")
"""The four image-quality features of a frame, in table order."""

FRAME_COLUMNS = (
    "frame_id", "device_id", "image_name", "captured_at", "received_at", "firmware",
    "ir_mode", "mean_intensity", "contrast", "sharpness", "noise_level", "label",
)
"""Columns of the frame feature tables, in table order."""
