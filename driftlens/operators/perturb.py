"""Controlled perturbation of frame tables, for stress-testing detectors and models.

* covariate shift: ordered, class-conditional rules that scale a feature and
  add normal noise, then floor at zero;
* label shift: append jittered copies of rows drawn with replacement from
  chosen classes;
* spike injection: give an exact random fraction of rows extreme sharpness,
  noise and brightness.

Noise and draws are hashed from a seed and row identity columns, so results
do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlens import FEATURES
from driftlens.functions.columns import clip_at_zero, is_finite, normalize_label
from driftlens.functions.random import normal, uniform_between
from driftlens.operators.sampling import flag_smallest, round_half_even, sample_with_replacement
from driftlens.sources.scratch import materialize


@dataclass(frozen=True)
class ShiftRule:
    feature: str
    scale: float
    noise_mean: float = 0.0
    noise_sd: float = 0.0
    labels: tuple[str, ...] | None = None
    rule_id: int = 0


def rules_from_table(rules: DataFrame) -> list[ShiftRule]:
    """Read a small rule table ``(rule_id, labels, feature, scale, noise_mean, noise_sd)`` in rule order."""
    out = []
    for r in rules.orderBy("rule_id").collect():  # a handful of configuration rows
        labels = tuple(r["labels"]) if r["labels"] is not None else None
        out.append(ShiftRule(r["feature"], float(r["scale"]), float(r["noise_mean"]), float(r["noise_sd"]),
                             labels, int(r["rule_id"])))
    return out


def covariate_shift(df: DataFrame, rules: Sequence[ShiftRule], id_cols: Sequence[str], seed: int = 42,
                    label: str = "label") -> DataFrame:
    """Apply rules in order; a rule touches rows whose normalised label it lists (or all rows)."""
    ids = [F.col(c) for c in id_cols]
    lab = normalize_label(label)
    out = df
    for rule in rules:
        x = F.col(rule.feature)
        if rule.noise_sd == 0:
            noise = F.lit(rule.noise_mean)
        else:
            noise = F.lit(rule.noise_mean) + F.lit(rule.noise_sd) * normal(seed, f"shift#{rule.rule_id}", *ids)
        shifted = clip_at_zero(x * F.lit(rule.scale) + noise)
        applies = F.lit(True) if rule.labels is None else F.coalesce(lab.isin(list(rule.labels)), F.lit(False))
        out = out.withColumn(rule.feature, F.when(applies, shifted).otherwise(x))
    return out


def label_shift(df: DataFrame, classes: Sequence[str], frac: float, id_cols: Sequence[str], seed: int = 42,
                label: str = "label", features=FEATURES, noise: float = 0.05,
                appended: str = "appended") -> DataFrame:
    """Every row (``appended`` false) plus ``round(frac * K)`` jittered copies drawn from the chosen classes.

    Copies keep their source's other columns.  If several columns identify a row, the last one
    numbers equal ids; copies get negative numbers there, so later seeded steps tell them apart.
    """
    features = list(features)
    pool = df.where(normalize_label(label).isin(list(classes)))
    drawn = sample_with_replacement(pool, frac, seed, id_cols, salt="label_shift")
    sds = drawn.agg(*[F.stddev_samp(F.when(is_finite(f), F.col(f))).alias(f) for f in features]).collect()[0]
    jitter = {
        f: clip_at_zero(F.col(f) + F.lit(noise * float(sds[f] or 0.0)) * normal(seed, f"label_shift#{f}", F.col("draw_no")))
        for f in features
    }
    copies = drawn.withColumns(jitter)
    if len(id_cols) > 1:
        copies = copies.withColumn(id_cols[-1], (-1 - F.col("draw_no")).cast(df.schema[id_cols[-1]].dataType))
    copies = copies.drop("draw_no").withColumn(appended, F.lit(True))
    return df.withColumn(appended, F.lit(False)).unionByName(copies)


def inject_spikes(df: DataFrame, frac: float, id_cols: Sequence[str], seed: int = 42,
                  spiked: str = "spiked") -> DataFrame:
    """Spike exactly ``round(frac * N)`` rows: sharpness x U(8, 15), noise x U(3, 6), brightness U(200, 255)."""
    f = float(frac)
    flagged = flag_smallest(df, lambda n: round_half_even(n.cast("double") * F.lit(f)), seed, "spikes", id_cols,
                            flag=spiked)
    ids = [F.col(c) for c in id_cols]
    s = F.col(spiked)
    return flagged.withColumns({
        "sharpness": F.when(s, F.col("sharpness") * uniform_between(8, 15, seed, "spikes#sharp", *ids))
        .otherwise(F.col("sharpness")),
        "noise_level": F.when(s, F.col("noise_level") * uniform_between(3, 6, seed, "spikes#noise", *ids))
        .otherwise(F.col("noise_level")),
        "mean_intensity": F.when(s, uniform_between(200, 255, seed, "spikes#bright", *ids))
        .otherwise(F.col("mean_intensity")),
    })


def perturb(df: DataFrame, rules: Sequence[ShiftRule], id_cols: Sequence[str], seed: int = 42,
            label_classes=("blur", "dark"), label_frac: float = 0.2, spike_frac: float = 0.1) -> DataFrame:
    """Covariate shift, then label shift, then spike injection (appended rows can be spiked too)."""
    shifted = covariate_shift(df, rules, id_cols, seed)
    # Spike injection reads its input several times (key histogram, cutoff,
    # flagging); writing the grown table once stops each read from redoing
    # the label-shift draws.
    grown = materialize(label_shift(shifted, label_classes, label_frac, id_cols, seed))
    return inject_spikes(grown, spike_frac, id_cols, seed)
