"""Jobs over single frame tables and the labelled seed set: preparation,
profiling, sampling, balancing and perturbation."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftlens import FEATURES, FRAME_COLUMNS
from driftlens.functions.columns import normalize_label
from driftlens.operators import augment, neighbors, perturb, prepare, profile, sampling
from driftlens.sources.scratch import materialize, work_dir
from driftlens.sources.tables import ROW_ID, drop_identity, read_table, read_with_identity

log = logging.getLogger(__name__)

SEED = 42
LABEL_SHIFT_CLASSES = ("blur", "dark")


def _frames(spark: SparkSession, data_dir: str, name: str = "frames") -> DataFrame:
    return read_table(spark, data_dir, name)


def seed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows of the labelled seed set with normalised labels."""
    li = read_table(spark, data_dir, "labelled_images")
    return prepare.usable_rows(prepare.with_normalized_label(li)).select("image_name", "label", *FEATURES)


# ------------------------------------------------------------------ prepare

def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.normalize_labels(_frames(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.select_features(_frames(spark, data_dir))


def filter_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.filter_by_label(_frames(spark, data_dir), LABEL_SHIFT_CLASSES)


def masked_update(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = normalize_label("label")
    rules = [
        (lab == "dark", "mean_intensity", F.col("mean_intensity") * F.lit(0.8)),
        (lab == "noisy", "contrast", F.col("contrast") + F.lit(15.0)),
        # NaN never satisfies the comparison (Spark orders NaN above every number).
        ((F.col("noise_level") > F.lit(4000.0)) & ~F.isnan("noise_level"), "noise_level", F.lit(4000.0)),
    ]
    return prepare.masked_update(_frames(spark, data_dir), rules)


def clip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.clip_features(_frames(spark, data_dir))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    codes, unseen = prepare.encode_labels(_frames(spark, data_dir, "baseline_frames"), _frames(spark, data_dir))
    path = os.path.join(work_dir(spark, "labels"), "unseen")
    unseen.write.parquet(path)
    log.warning("current labels without a baseline code, with their counts, are in %s", path)
    return codes


# ------------------------------------------------------------------ profile

def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_overview(_frames(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_distribution(_frames(spark, data_dir))


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.feature_stats(_frames(spark, data_dir))


def mean_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.mean_shift(_frames(spark, data_dir, "baseline_frames"), _frames(spark, data_dir))


# ----------------------------------------------------------------- sampling

def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_with_identity(spark, data_dir, "frames")
    return drop_identity(sampling.sample_exact(df, 0.1, SEED, list(ROW_ID)))


def sample_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_with_identity(spark, data_dir, "frames")
    out = sampling.sample_with_replacement(df, 0.2, SEED, list(ROW_ID))
    return out.select("draw_no", *FRAME_COLUMNS)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    li = prepare.with_normalized_label(read_table(spark, data_dir, "labelled_images"))
    split = sampling.stratified_split(li, "label", ["image_name"], ratio=0.7, seed=SEED)
    return split.select("image_name", "label", "side")


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.union_all(_frames(spark, data_dir, "baseline_frames"), _frames(spark, data_dir))


def adaptation_set(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _frames(spark, data_dir, "baseline_frames").withColumn("source", F.lit("baseline"))
    cur = read_with_identity(spark, data_dir, "frames")
    drawn = drop_identity(sampling.sample_exact(cur, 0.3, SEED, list(ROW_ID), salt="adaptation"))
    return base.unionByName(drawn.withColumn("source", F.lit("current")))


# --------------------------------------------------------------- balancing

def class_balance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = seed_points(spark, data_dir)
    return augment.class_balance_plan(pts, 12 * pts.count())


def _neighbour_count(points: DataFrame) -> int:
    """k = min(3, smallest class size - 1), from one row per class."""
    sizes = [r["n"] for r in points.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()]
    return min(3, min(sizes) - 1) if sizes else 0


def class_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = seed_points(spark, data_dir)
    return neighbors.class_knn(pts, max(_neighbour_count(pts), 0))


def class_knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = seed_points(spark, data_dir)
    return neighbors.class_knn_approx(pts, max(_neighbour_count(pts), 0))


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = seed_points(spark, data_dir)
    return augment.smote(pts, 12 * pts.count(), seed=SEED)


def gaussian_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    return augment.gaussian_jitter(seed_points(spark, data_dir), seed=SEED)


def augment_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed set -> SMOTE to 12x its size -> jitter -> per-class 70/30 split.

    Returns the augmented rows with ``side`` baseline or current.  Synthetic
    rows have no name, so the split keys rows by a content hash plus the draw.
    """
    pts = seed_points(spark, data_dir)
    grown = augment.smote(pts, 12 * pts.count(), seed=SEED)
    content = F.sha2(F.to_json(F.struct(*FEATURES, "label")), 256)
    # Equal synthetic rows are told apart by their number, so they can land on different sides.
    copy = F.row_number().over(Window.partitionBy("image_name", "label", *FEATURES).orderBy("label"))
    rid = F.coalesce(F.col("image_name"), F.concat_ws("-", content, copy.cast("string")))
    grown = grown.withColumn("_rid", rid)
    # The split reads its input several times; write the augmented table once.
    jittered = materialize(augment.gaussian_jitter(grown, seed=SEED, id_cols=("_rid",)))
    split = sampling.stratified_split(jittered, "label", ["_rid"], ratio=0.7, seed=SEED)
    return split.drop("_rid")


# --------------------------------------------------------------- perturbing

def _rules(spark: SparkSession, data_dir: str):
    return perturb.rules_from_table(read_table(spark, data_dir, "shift_rules"))


def covariate_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_with_identity(spark, data_dir, "frames")
    return drop_identity(perturb.covariate_shift(df, _rules(spark, data_dir), list(ROW_ID), SEED))


def label_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_with_identity(spark, data_dir, "frames")
    out = perturb.label_shift(df, LABEL_SHIFT_CLASSES, 0.2, list(ROW_ID), SEED)
    return out.select(*FRAME_COLUMNS, "appended")


def inject_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_with_identity(spark, data_dir, "frames")
    return perturb.inject_spikes(df, 0.1, list(ROW_ID), SEED).select(*FRAME_COLUMNS, "spiked")


def perturb_for_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_with_identity(spark, data_dir, "frames")
    out = perturb.perturb(df, _rules(spark, data_dir), list(ROW_ID), SEED)
    return out.select(*FRAME_COLUMNS, "appended", "spiked")
