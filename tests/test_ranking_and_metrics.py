"""Ranks, Spearman and MAE against brute-force computations on rows built here."""

import itertools

import pytest

from paddock.models.metrics import mae, spearman


def brute_average_rank(values, v):
    less = sum(1 for x in values if x < v)
    equal = sum(1 for x in values if x == v)
    return less + (equal + 1) / 2


def brute_spearman(xs, ys):
    rx = [brute_average_rank(xs, x) for x in xs]
    ry = [brute_average_rank(ys, y) for y in ys]
    n = len(xs)
    mx, my = sum(rx) / n, sum(ry) / n
    cov = sum((a - mx) * (b - my) for a, b in zip(rx, ry))
    vx = sum((a - mx) ** 2 for a in rx)
    vy = sum((b - my) ** 2 for b in ry)
    if n < 2 or vx == 0 or vy == 0:
        return None
    return cov / (vx * vy) ** 0.5


ROWS = [
    # group, key, value: ties, a null and one large group next to small ones
    *[("big", f"d{i}", float(i % 7)) for i in range(60)],
    ("small", "a", 1.0), ("small", "b", 1.0), ("small", "c", None), ("small", "d", 0.5),
    ("single", "x", 3.0),
]


@pytest.mark.parametrize("pairs", [
    [(1, 1.5), (2, 1.5), (3, 4), (4, 3)],
    [(1, 4), (2, 3), (3, 2), (4, 1)],
    [(1, 2), (2, 2), (3, 2), (4, 2)],
    [(5, 1)],
])
def test_spearman_and_mae_match_brute_force(spark, pairs):
    rows = [("s", a, float(p)) for a, p in pairs] + [("s", None, 1.0), ("s", 3, None)]
    df = spark.createDataFrame(rows, "g string, actual_position int, predicted_position double")
    s = spearman(df, ["g"]).collect()[0]["spearman"]
    expected = brute_spearman([a for a, _ in pairs], [p for _, p in pairs])
    assert (s is None and expected is None) or abs(s - expected) < 1e-9
    m = mae(df, ["g"]).collect()[0]["mae"]
    assert abs(m - sum(abs(a - p) for a, p in pairs) / len(pairs)) < 1e-12


def test_spearman_unchanged_by_monotone_transform(spark):
    rows = [("s", i, float((i * 7) % 5)) for i in range(1, 20)]
    df = spark.createDataFrame(rows, "g string, actual_position int, predicted_position double")
    base = spearman(df, ["g"]).collect()[0]["spearman"]
    cubed = df.selectExpr("g", "actual_position", "pow(predicted_position, 3) + 7 AS predicted_position")
    assert abs(spearman(cubed, ["g"]).collect()[0]["spearman"] - base) < 1e-12
