"""Frames whose readings a healthy camera would hardly send."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlens import FEATURES
from driftlens.operators.quantiles import exact_quantiles

HEALTHY_SHARE = Fraction(999, 1000)


def healthy_bounds(base: DataFrame, features=FEATURES) -> dict[str, float | None]:
    """For each feature, the value that all but one in a thousand healthy readings do not exceed."""
    return exact_quantiles(base, features, HEALTHY_SHARE)


def looks_spoofed(bounds: Mapping[str, float | None], at_least: int = 2) -> Column:
    """Whether ``at_least`` features lie above their bounds.

    Infinity lies above every bound, NULL and NaN above none, and a feature without a bound never counts.
    """
    above = [F.when(~F.isnan(f) & (F.col(f) > bound), 1).otherwise(0) for f, bound in bounds.items() if bound is not None]
    return sum(above, F.lit(0)) >= at_least


def suspects_by_device(frames: DataFrame, suspect: Column) -> DataFrame:
    """Per camera: its frames, how many of them are suspect, and when the first and last of these were captured."""
    when = F.when(suspect, F.col("captured_at"))
    return (frames.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("n_frames"), F.count_if(suspect).alias("n_suspect"),
                 F.min(when).alias("first_suspect_at"), F.max(when).alias("last_suspect_at"))
            .select("device_id", "n_frames", "n_suspect", (F.col("n_suspect") / F.col("n_frames")).alias("suspect_share"),
                    "first_suspect_at", "last_suspect_at"))
