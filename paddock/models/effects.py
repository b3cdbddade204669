"""Effects of several factors on a measured value, told apart by penalised least squares.

A value is explained as the mean of its group plus one effect for each factor,
such as a driver and a car, plus a slope for each covariate. Squared effects and
slopes are added to the squared errors, which makes the solution unique even
where two factors never vary apart, and pulls rarely seen ones to the mean.

Rows that are equal in factors and covariates are added up before they are
moved, so a task sees one row for each combination that occurs in its group, not
one for each measurement. It solves the normal equations by conjugate gradients
and never builds a matrix: time and memory grow with the combinations alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import ship_package

#: The solution is reached when the equations hold to this share of the values' spread.
TOLERANCE = 1e-12


def solve_effects(codes: list[np.ndarray], slopes: list[np.ndarray], weight: np.ndarray, value: np.ndarray) -> list[np.ndarray]:
    """Effects by factor and one slope by covariate that minimise weighted squared errors plus their own squares.

    ``codes`` number each factor's levels from 0; ``value`` and ``slopes`` are
    centred by the caller.
    """
    sizes = [int(code.max()) + 1 for code in codes]
    cuts = np.cumsum([*sizes, *[1] * len(slopes)])[:-1]

    def explained(effects):
        parts = np.split(effects, cuts)
        by_factor = sum(part[code] for part, code in zip(parts, codes))
        return by_factor + sum(part * slope for part, slope in zip(parts[len(codes):], slopes))

    def gathered(errors):
        own = [np.bincount(code, errors, size) for code, size in zip(codes, sizes)]
        return np.concatenate([*own, *[[errors @ slope] for slope in slopes]])

    right = gathered(weight * value)
    effects, rest = np.zeros(len(right)), right
    step, size = rest, rest @ rest
    for _ in range(10 * len(right) + 50):
        if size <= TOLERANCE**2 * max(right @ right, 1e-300):
            break
        image = gathered(weight * explained(step)) + step
        length = size / (step @ image)
        effects, rest = effects + length * step, rest - length * image
        size, before = rest @ rest, size
        step = rest + size / before * step
    return np.split(effects, cuts)


def factor_effects(
    rows: DataFrame, group_cols: list[str], factors: dict[str, list[str]], value: str, covariates: tuple[str, ...] = ()
) -> DataFrame:
    """Effects of the factors on ``value`` within each group.

    ``factors`` names each factor and the columns that make up its levels.
    Returns, for each combination of factors and covariates that occurs, its
    number of rows ``n``, the group's mean ``mean`` and ``<factor>_effect`` for
    each factor. Rows without a value or a covariate do not count; nulls in a
    factor's columns are a level like any other.
    """
    columns = list(dict.fromkeys(c for own in factors.values() for c in own if c not in group_cols))
    known = rows.where(F.col(value).isNotNull())
    for name in covariates:
        known = known.where(F.col(name).isNotNull())
    cells = known.groupBy(*group_cols, *columns, *covariates).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(value).cast("double")).alias("_value"))
    kinds = {f.name: f.dataType.simpleString() for f in cells.schema}
    kept = [*group_cols, *columns, *covariates, "n"]
    effects = [f"{name}_effect" for name in factors]

    def solve(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values([*columns, *covariates], kind="mergesort").reset_index(drop=True)  # sums do not depend on arrival
        weight, values = own["n"].to_numpy(float), own["_value"].to_numpy(float)
        mean = np.average(values, weights=weight)
        codes = [own.groupby(cols, dropna=False, sort=False).ngroup().to_numpy() for cols in factors.values()]
        slopes = [own[c].to_numpy(float) - np.average(own[c].to_numpy(float), weights=weight) for c in covariates]
        found = solve_effects(codes, slopes, weight, values - mean)
        return own[kept].assign(mean=mean, **{name: part[code] for name, part, code in zip(effects, found, codes)})

    ship_package()
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in kept), "mean double", *(f"`{name}` double" for name in effects)])
    return cells.groupBy(*group_cols).applyInPandas(solve, schema)
