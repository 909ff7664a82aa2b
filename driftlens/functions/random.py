"""Seeded, partition-independent random draws built from row hashes.

Spark's ``rand(seed)`` depends on how rows fall into partitions.  These
expressions hash a seed, a salt naming the use, and columns that identify a
row, so a row gets the same draw however the table is split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2 ** 52)


def uniform(seed: int, salt: str, *ids) -> Column:
    """U(0, 1), strictly inside the interval, from 52 bits of a 64-bit hash."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *ids)
    return (F.shiftrightunsigned(h, 12).cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def uniform_between(lo: float, hi: float, seed: int, salt: str, *ids) -> Column:
    return F.lit(float(lo)) + uniform(seed, salt, *ids) * F.lit(float(hi) - float(lo))


def normal(seed: int, salt: str, *ids) -> Column:
    """N(0, 1) by the Box-Muller transform on two independent uniforms."""
    u1 = uniform(seed, salt + "#bm1", *ids)
    u2 = uniform(seed, salt + "#bm2", *ids)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
