"""Exact quantiles of large columns without sorting them.

A sketch of the column suggests values near the quantile.  One pass counts how many values lie
below each suggestion and up to it, which either proves one of them right or leaves a narrow
open range between two, of which the next sketch is made.  Every pass returns a few numbers per
column, and a range holds about a thousandth of the values of the one before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlens.functions.columns import is_finite

ACCURACY = 10_000
"""The sketch misses a rank by at most one in so many values."""


def exact_quantiles(df: DataFrame, columns: Sequence[str], share: Fraction) -> dict[str, float | None]:
    """For each column the smallest value that at least ``share`` of its finite values do not exceed.

    Repeated values count each time.  NULL, NaN and infinite values are left out; without any
    others the quantile is None.
    """
    if not 0 < share <= 1:
        raise ValueError("the share must lie above 0 and not exceed 1")
    df = df.select(*[F.when(is_finite(c), F.col(f"`{c}`")).alias(str(i)) for i, c in enumerate(columns)])
    names = df.columns
    counts = df.agg(*[F.count(c).alias(c) for c in names]).first()
    found: dict[str, float | None] = {c: None for c in names}
    ranks = {c: -(-counts[c] * share.numerator // share.denominator) for c in names}
    # Of each column that is still open: the limits of the range, and how many values lie below it and in it.
    ranges = {c: (None, None, 0, counts[c]) for c in names if counts[c]}
    while ranges:
        inside = {c: _between(F.col(c), low, high) for c, (low, high, _, _) in ranges.items()}
        sketches = df.agg(*[
            F.percentile_approx(F.when(inside[c], F.col(c)), [
                min(1.0, max(0.0, (ranks[c] - below) / size + step / ACCURACY)) for step in (-2, 0, 2)], ACCURACY).alias(c)
            for c, (_, _, below, size) in ranges.items()]).first()
        guesses = {c: sorted(set(sketches[c])) for c in ranges}
        at = df.agg(*[F.count_if(test).alias(f"{c}_{i}_{name}") for c in ranges for i, guess in enumerate(guesses[c])
                      for name, test in (("under", F.col(c) < guess), ("upto", F.col(c) <= guess))]).first()
        for c, (low, high, below, size) in list(ranges.items()):
            upper = below + size
            for i, guess in enumerate(guesses[c]):
                if at[f"{c}_{i}_upto"] < ranks[c]:
                    low, below = guess, at[f"{c}_{i}_upto"]
                elif at[f"{c}_{i}_under"] < ranks[c]:
                    found[c] = guess
                    del ranges[c]
                    break
                else:
                    high, upper = guess, at[f"{c}_{i}_under"]
                    break
            if c in ranges:
                ranges[c] = (low, high, below, upper - below)
    return {column: found[c] for column, c in zip(columns, names)}


def _between(x: Column, low: float | None, high: float | None) -> Column:
    above = F.lit(True) if low is None else x > low
    return above if high is None else above & (x < high)
