"""Scalar column expressions: label normalisation, finiteness, clipping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points: tab, LF, VT, FF, CR, space, next line,
# no-break space, ogham space, en quad .. hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
TRIM_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_label(c: str | Column) -> Column:
    """Lower-case and strip Unicode white space at both ends; NULL stays NULL."""
    return F.regexp_replace(F.lower(col_of(c)), TRIM_PATTERN, "")


def is_finite(c: str | Column) -> Column:
    """True for finite doubles, false for NULL, NaN and +-Infinity.

    Spark orders NaN above +Infinity, so one range test rejects NaN and both
    infinities; NULL compares to NULL and is mapped to false.
    """
    x = col_of(c)
    return F.coalesce((x > F.lit(float("-inf"))) & (x < F.lit(float("inf"))), F.lit(False))


def all_finite(cols) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & is_finite(c)
    return out


def clip_at_zero(c: str | Column) -> Column:
    """Floor at 0.0: negatives (also -Infinity and -0.0) become 0.0; NULL and NaN stay."""
    x = col_of(c)
    return F.when(x.isNull() | F.isnan(x), x).when(x <= F.lit(0.0), F.lit(0.0)).otherwise(x)
