"""Statistics operators against brute-force computations on data the test builds."""

import math
import random

import numpy as np
import pytest

from ledgerlens.operators import stats


def test_exact_quantiles_and_box(spark):
    rnd = random.Random(5)
    rows = [("a", float(rnd.randint(-50, 50))) for _ in range(2000)] + [("b", rnd.gauss(0, 1)) for _ in range(37)]
    rows += [("c", 4.0), ("a", None)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE").repartition(7)
    got = {r.g: r for r in stats.box_stats(df, "g", "v").collect()}
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
        iqr = q3 - q1
        r = got[g]
        assert r.n == len(vals)
        assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
        assert r.lower_whisker == vals[vals >= q1 - 1.5 * iqr].min()
        assert r.upper_whisker == vals[vals <= q3 + 1.5 * iqr].max()
        assert r.outliers == int(((vals < q1 - 1.5 * iqr) | (vals > q3 + 1.5 * iqr)).sum())


def test_approx_quantiles_rank_error(spark):
    rnd = random.Random(9)
    vals = [rnd.random() for _ in range(5000)]
    df = spark.createDataFrame([("x", v) for v in vals], "g STRING, v DOUBLE")
    r = stats.approx_quantiles(df, "g", "v", {"p50": 0.5}).collect()[0]
    rank = sum(1 for v in vals if v <= r.p50)
    assert abs(rank - 0.5 * len(vals)) <= 0.01 * len(vals) + 1


def _kmeans_brute_force(points, k, rounds=100):
    names = [p[0] for p in points]
    x = np.array([[p[1], p[2]] for p in points], dtype=float)
    z = np.zeros_like(x)
    for j in range(2):
        sd = x[:, j].std()
        z[:, j] = (x[:, j] - x[:, j].mean()) / sd if sd > 0 else 0.0
    n = len(points)
    order = sorted(range(n), key=lambda i: (x[i, 1], names[i]))
    centres = [z[order[math.floor(i * n / k)]].copy() for i in range(k)]
    assign = None
    for _ in range(rounds):
        d = np.array([[np.sqrt(((z[i] - c) ** 2).sum()) for c in centres] for i in range(n)])
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for s in range(k):
            if (assign == s).any():
                centres[s] = z[assign == s].mean(axis=0)
    d = [np.sqrt(((z[i] - centres[assign[i]]) ** 2).sum()) for i in range(n)]
    return {names[i]: (int(assign[i]), d[i]) for i in range(n)}


def test_kmeans_matches_brute_force(spark):
    rnd = random.Random(2)
    pts = [(f"s{i:03d}", rnd.gauss(i % 3 * 4, 1), rnd.gauss(i % 4, 0.5)) for i in range(60)]
    df = spark.createDataFrame(pts, "state STRING, g DOUBLE, s DOUBLE")
    got = {r.state: (r.segment, r.distance) for r in stats.kmeans_segments(spark, df, "state", ["g", "s"], ["s", "state"]).collect()}
    want = _kmeans_brute_force(pts, 4)
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    for k in want:
        assert got[k][1] == pytest.approx(want[k][1])


def test_linear_trend(spark):
    pts = [("a", t, 3.0 + 2.0 * t) for t in range(8090, 8096)] + [("b", 8090, 1.0), ("b", 8091, 2.0)]
    df = spark.createDataFrame(pts, "k STRING, t BIGINT, y DOUBLE")
    got = {r.k: r for r in stats.linear_trend(df, ["k"], "t", "y").collect()}
    assert set(got) == {"a"}
    assert got["a"].slope == pytest.approx(2.0)
    assert got["a"].forecast == pytest.approx(3.0 + 2.0 * 8096)
