"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000.0

# Recency weights of a team's season mean, by how many seasons before the one
# preceding the target season it lies: the previous season weighs 1.0, then
# 0.8, 0.6 and 0.4; anything else (older, or at/after the target) weighs 0.2.
RECENCY_WEIGHTS = {0: 1.0, 1: 0.8, 2: 0.6, 3: 0.4}
RECENCY_DEFAULT_WEIGHT = 0.2


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_to_seconds(c) -> Column:
    """Microsecond duration to fractional seconds; null stays null."""
    return _col(c).cast("double") / F.lit(MICROS_PER_SECOND)


def years_ago(season, target_season) -> Column:
    """Seasons between a history season and the one just before the target."""
    return _col(target_season) - _col(season) - F.lit(1)


def recency_weight(season, target_season) -> Column:
    """Weight of a season's mean when averaging team strength for a target season."""
    ago = years_ago(season, target_season)
    expr = None
    for k, w in RECENCY_WEIGHTS.items():
        expr = (F.when(ago == k, F.lit(w)) if expr is None else expr.when(ago == k, F.lit(w)))
    return expr.otherwise(F.lit(RECENCY_DEFAULT_WEIGHT))


def is_finite(c) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_or_null(c) -> Column:
    """NaN and infinities become null; other values are kept."""
    return F.when(is_finite(c), _col(c))


def position_label(c) -> Column:
    """Raw classification position to an integer label, truncated toward zero.

    Missing, NaN and infinite positions give null instead of failing the cast.
    """
    return F.when(is_finite(c), _trunc_int(c))


def _trunc_int(c) -> Column:
    x = _col(c)
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("int")


def truncated_position(c) -> Column:
    """Position truncated toward zero, as a double for averaging."""
    return _trunc_int(c).cast("double")
