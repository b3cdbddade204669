"""Finishing places from uncertain predictions.

A driver's outcome is the prediction plus one of the errors made before, each
equally likely and independent of the other drivers'. For each possible outcome
the chances of the others to be ahead are known, and the distribution of how
many are follows by adding one driver after the other.

Drivers with equal outcomes are ordered at random, as if each drew a number from
0 to 1. Given the drawn number, the others are independent again, and the
distribution is a polynomial in it, so a Gauss-Legendre sum over few drawn
numbers gives the exact mean.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from paddock.session import ship_package


def place_distribution(predictions: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Chance of each place (column) for each prediction (row); the lowest outcome takes the first place."""
    n = len(predictions)
    ordered = [np.sort(p + errors) for p in predictions]
    draws, shares = np.polynomial.legendre.leggauss(n // 2 + 1)
    draws, shares = (draws + 1) / 2, shares / 2
    chances = np.zeros((n, n))
    for i, outcomes in enumerate(ordered):
        values, times = np.unique(outcomes, return_counts=True)
        others = [own for j, own in enumerate(ordered) if j != i]
        below = np.array([np.searchsorted(own, values, "left") for own in others]).reshape(n - 1, len(values)) / len(errors)
        equal = np.array([np.searchsorted(own, values, "right") for own in others]).reshape(n - 1, len(values)) / len(errors) - below
        tied = equal.any(axis=0)
        ahead = np.concatenate([below[:, ~tied], *(below[:, tied] + draw * equal[:, tied] for draw in draws)], axis=1)
        weight = np.concatenate([times[~tied], *(share * times[tied] for share in shares)]) / len(errors)
        places = np.zeros((n, ahead.shape[1]))
        places[0] = 1
        for chance in ahead:
            places[1:] = places[1:] * (1 - chance) + places[:-1] * chance
            places[0] *= 1 - chance
        chances[i] = places @ weight
    return chances


def place_chances(scored: DataFrame, errors: DataFrame, group_cols: list[str], top: int = 10) -> DataFrame:
    """Chances of each scored driver: group columns, driver, predicted_position, p_pole, p_top<top>, expected_place.

    ``errors`` holds the groups' past errors (actual minus predicted) in column
    ``error``. A group without errors gives no rows, and a driver without a
    prediction takes no part.
    """
    kinds = {f.name: f.dataType.simpleString() for f in scored.schema}

    def chances(own: pd.DataFrame, past: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("driver").reset_index(drop=True)
        if own.empty or past.empty:
            return own.iloc[:0].assign(p_pole=0.0, p_top=0.0, expected_place=0.0)
        places = place_distribution(own["predicted_position"].to_numpy(float), np.sort(past["error"].to_numpy(float)))
        return own.assign(p_pole=places[:, 0], p_top=places[:, :top].sum(axis=1), expected_place=places @ np.arange(1, len(own) + 1))

    ship_package()
    keys = ", ".join(f"`{c}` {kinds[c]}" for c in group_cols)
    drivers = scored.where("predicted_position is not null").select(*group_cols, "driver", "predicted_position")
    past = errors.where("error is not null").select(*group_cols, "error")
    return drivers.groupBy(*group_cols).cogroup(past.groupBy(*group_cols)).applyInPandas(
        chances, f"{keys}, driver string, predicted_position double, p_pole double, p_top double, expected_place double"
    ).withColumnRenamed("p_top", f"p_top{top}")
