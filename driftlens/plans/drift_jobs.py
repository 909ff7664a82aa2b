"""Drift jobs: baseline_frames (a healthy period) against frames (production)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from driftlens.operators import drift, profile, spoofing
from driftlens.operators import joint_drift as joint
from driftlens.sources.scratch import work_dir
from driftlens.sources.tables import read_table


def _pair(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "baseline_frames"), read_table(spark, data_dir, "frames")


def shared_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.shared_histogram(*_pair(spark, data_dir))


def ks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.ks_test(*_pair(spark, data_dir))


def psi(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.psi(*_pair(spark, data_dir))


def psi_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.psi_severity(*_pair(spark, data_dir))


def wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.wasserstein(*_pair(spark, data_dir))


def feature_drift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.feature_drift_scores(*_pair(spark, data_dir))


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.chi_square(*_pair(spark, data_dir))


def proportion_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.proportion_z_test(*_pair(spark, data_dir))


def jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.jensen_shannon(*_pair(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.FrameComparison(*_pair(spark, data_dir)).column_profile()


def column_drift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.FrameComparison(*_pair(spark, data_dir)).column_drift_table()


def dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.FrameComparison(*_pair(spark, data_dir)).dataset_drift()


def drift_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.FrameComparison(*_pair(spark, data_dir)).drift_vote()


def device_drift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per camera and feature: KS, PSI with severity and normed Wasserstein, frames against baseline.

    Drift in production rarely hits every camera alike; this localises it.
    """
    base, cur = _pair(spark, data_dir)
    out = drift.segment_drift_scores(base, cur, "device_id")
    return out.withColumn("device_id", out["device_id"].cast("long"))


def drift_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, the change in mean split into a part from the class mix and a part from the readings."""
    return profile.mean_change_causes(*_pair(spark, data_dir))


def joint_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a classifier tells current frames from baseline frames by all features together."""
    return joint.joint_drift(*_pair(spark, data_dir))


def quarantine_spoofed_frames(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write frames whose readings look spoofed to ``quarantine`` and count them per camera.

    By default the table goes to a new folder in the shared folder.
    """
    base, frames = _pair(spark, data_dir)
    suspect = spoofing.looks_spoofed(spoofing.healthy_bounds(base))
    frames.where(suspect).write.parquet(quarantine or os.path.join(work_dir(spark, "quarantine"), "frames"))
    return spoofing.suspects_by_device(frames, suspect)
