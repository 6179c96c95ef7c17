"""Sketches over spans of years, seasonal forecasts, lasting changes of level and figures as known on a date."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from ledgerlens import jobs
from ledgerlens.operators import forecast, sketches
from ledgerlens.operators.stats import linear_trend
from ledgerlens.plans import history, reports


def test_span_quantiles_stay_close_to_the_true_rank(spark):
    rnd = random.Random(3)
    rows = [("a", 2018 + i % 5, 1 + i % 4, rnd.gauss(i % 5, 3)) for i in range(60_000)] + [("b", 2020, 1, 7.0)] * 3
    rows += [("a", 2018, 1, None), ("a", 2018, 1, math.nan), ("c", 2019, 2, None)]
    df = spark.createDataFrame(rows, "g STRING, year INT, quarter INT, v DOUBLE").repartition(9)
    stored = sketches.quarterly_sketches(df, "g", "v").checkpoint()
    probs = {"p10": 0.1, "p50": 0.5, "p99": 0.99}
    got = sketches.span_quantiles(stored, "g", sketches.year_spans(stored), probs).collect()
    assert {(r.first_year, r.last_year) for r in got if r.g == "a"} == {(a, b) for a in range(2018, 2023) for b in range(a, 2023)}
    for r in got:
        values = np.array([v for g, y, _, v in rows if g == r.g and r.first_year <= y <= r.last_year and v is not None and v == v])
        assert r.n == len(values)
        for name, p in probs.items():
            assert (values < r[name]).mean() - 0.01 <= p <= (values <= r[name]).mean() + 0.01
    empty = stored.limit(0)
    assert sketches.span_quantiles(empty, "g", sketches.year_spans(empty), probs).count() == 0


def _smoothed(points):
    """The seasonal forecast as a plain loop."""
    t, y = np.array([p[0] for p in points]), np.array([p[1] for p in points])
    trend, base = np.polyfit(t - t.mean(), y, 1)
    at, season, squares = t[0] - 1, [0.0] * 4, 0.0
    level = base + trend * (at - t.mean())
    for now, value in points:
        level += trend * (now - at)
        error = value - level - season[now % 4]
        level += forecast.LEVEL_RATE * error
        trend += forecast.TREND_RATE * error
        season[now % 4] += forecast.SEASON_RATE * error
        squares, at = squares + error**2, now
    return level + trend + season[(at + 1) % 4], math.sqrt(squares / len(points))


def test_seasonal_forecast_equals_a_loop(spark):
    rnd = random.Random(4)
    series = {k: [(8070 + i, i * 2 + [5, -3, 0, -2][i % 4] + rnd.random()) for i in range(30) if rnd.random() < 0.8] for k in "abcd"}
    rows = [(k, t, y) for k, points in series.items() for t, y in points] + [("a", 9000, None), (None, 1, 1.0), ("short", 1, 1.0)]
    rnd.shuffle(rows)
    got = {r.k: r for r in forecast.seasonal_forecast(spark.createDataFrame(rows, "k STRING, t INT, y DOUBLE"), ["k"], "t", "y").collect()}
    assert set(got) == set(series)
    for k, points in series.items():
        assert (got[k].points, got[k].next_t) == (len(points), points[-1][0] + 1)
        assert (got[k].forecast, got[k].typical_error) == pytest.approx(_smoothed(points))


def test_seasonal_forecast_beats_the_straight_line(spark, medium_root):
    """Each of the last four quarters is forecast from those before it."""
    dynamics = jobs.transaction_dynamics(spark, medium_root, ordered=False).checkpoint()
    seasonal, straight = [], []
    for quarter in range(1, 5):
        known = dynamics.where(f"year < 2024 OR (year = 2024 AND quarter < {quarter})")
        true = {(r.state, r.transaction_type): r.total_amount for r in dynamics.where(f"year = 2024 AND quarter = {quarter}").collect()}
        for errors, report in ((seasonal, reports.seasonal_amount_forecast(known)), (straight, reports.amount_trend_forecast(known))):
            for r in report.where(f"next_year = 2024 AND next_quarter = {quarter} AND points >= 8").collect():
                if true.get((r.state, r.transaction_type)):
                    errors.append(abs(r.forecast_amount / true[r.state, r.transaction_type] - 1))
    assert len(seasonal) == len(straight) > 100
    assert np.mean(seasonal) < 0.7 * np.mean(straight)


def test_level_shifts_finds_the_planted_ones(spark):
    rnd = random.Random(8)
    noisy = lambda *levels: [level + rnd.gauss(0, 1) for level, n in levels for _ in range(n)]
    series = {
        "one": noisy((10, 12), (3, 15)), "two": noisy((0, 10), (9, 9), (-4, 10)), "clean step": [1.0] * 6 + [2.0] * 5,
        "constant": [0.1] * 20, "zero": [0.0] * 20, "short": [1.0, 9.0], "spike": [1.0, 1.5] * 6 + [80.0] + [1.5, 1.0] * 6,
    }
    flat = {f"flat {i}": noisy((5, 24)) for i in range(60)}
    rows = [(k, i, v) for k, values in (series | flat).items() for i, v in enumerate(values)] + [("one", 99, None), ("one", 98, math.nan)]
    rnd.shuffle(rows)
    got = forecast.level_shifts(spark.createDataFrame(rows, "k STRING, t INT, y DOUBLE"), ["k"], "t", "y").collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.k, r.t)):
        found.setdefault(r.k, []).append(r.t)
    assert sum(k in flat for k in found) <= 2
    assert {k: v for k, v in found.items() if k in series} == {"one": [12], "two": [10, 19], "clean step": [6]}
    step = next(r for r in got if r.k == "clean step")
    assert (step.level_before, step.level_after) == (1.0, 2.0)
    assert forecast.level_shifts(spark.createDataFrame([], "k STRING, t INT, y DOUBLE"), ["k"], "t", "y").count() == 0


def test_versions_known_on_a_date_equal_the_filtered_history(spark):
    rnd = random.Random(6)
    start = dt.datetime(2019, 1, 1)
    moment = lambda: start + dt.timedelta(hours=rnd.randint(0, 40_000))
    rows = []
    for i in range(400):
        low, high = sorted((moment(), moment()))
        rows.append((i, low, rnd.choice([high, None, low, low + dt.timedelta(hours=1)])))
    dates = [moment() for _ in range(40)] + [rows[0][1], rows[1][1], dt.datetime(1980, 5, 5), dt.datetime(2100, 1, 1), None]
    got = history.known_on(
        spark.createDataFrame(rows, "id INT, valid_from TIMESTAMP, valid_to TIMESTAMP"), spark.createDataFrame([(d,) for d in dates + dates[:3]], "as_of TIMESTAMP")
    ).collect()
    expected = sorted((d, i) for d in set(dates) - {None} for i, low, high in rows if low <= d and (high is None or d < high))
    assert sorted((r.as_of, r.id) for r in got) == expected
