"""Local-market jobs and their operators against plain Python and numpy."""

from __future__ import annotations

import datetime
import math
import random
from itertools import product

import numpy as np

from parcelscope.operators import regression as R
from parcelscope.operators import stats as ST
from parcelscope.operators.recent import with_recent_mean
from parcelscope.plans import markets


def test_recent_mean_counts_earlier_days_only(spark):
    rng = random.Random(5)
    start = datetime.date(2017, 2, 25)
    rows = [
        (i, rng.choice(["a", "b", None]), rng.choice([None, *(start + datetime.timedelta(d) for d in range(12))]), rng.choice([None, 1.0, 2.5, -4.0]))
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "id int, place string, day date, x double")
    found = {r["id"]: (r["n"], r["mean"]) for r in with_recent_mean(df, "place", "day", "x", 3, "n", "mean").collect()}
    assert len(found) == len(rows)
    for i, place, day, _ in rows:
        near = [
            x for _, p, d, x in rows
            if place is not None and day is not None and p == place and d is not None and 1 <= (day - d).days <= 3
        ]
        values = [x for x in near if x is not None]
        n, mean = found[i]
        assert n == len(near)
        assert mean is None if not values else math.isclose(mean, sum(values) / len(values), abs_tol=1e-12)


def expected_error(train: np.ndarray, test: np.ndarray) -> float | None:
    """Least squares on the first columns, the label being the last one."""
    varying = [i for i in range(train.shape[1] - 1) if np.ptp(train[:, i])]
    x = np.column_stack([np.ones(len(train)), train[:, varying]])
    if np.linalg.matrix_rank(x) < x.shape[1]:
        return None
    line = np.linalg.lstsq(x, train[:, -1], rcond=None)[0]
    guess = np.column_stack([np.ones(len(test)), test[:, varying]]) @ line
    return float(np.sqrt(np.mean((guess - test[:, -1]) ** 2)))


def same_error(got: float | None, expected: float | None) -> bool:
    return got is None if expected is None else math.isclose(got, expected, rel_tol=1e-7)


def test_backtest_of_built_rows(spark):
    """``twin`` repeats ``a`` in the first period only, so the fit is undefined there; ``late``
    is constant until the third."""
    rng = np.random.default_rng(2)
    rows = []
    for period, n in [(1, 12), (3, 15), (4, 9), (9, 1)]:
        for _ in range(n):
            a, b, noise = rng.normal(size=3).tolist()
            rows.append((period, a, a if period == 1 else b, float(period > 3) * b, 2 * a - b + noise))
    df = spark.createDataFrame(rows, "period int, a double, twin double, late double, y double").repartition(3)
    models = {"mean": [], "one": ["a"], "all": ["a", "twin", "late"]}
    got = R.backtest(df, "period", models, "y")
    assert [(r["period"], r["n_train"], r["n_test"]) for r in got] == [(3, 12, 15), (4, 27, 9), (9, 36, 1)]
    assert [r["all"] is None for r in got] == [True, False, False]
    values = np.array(rows)
    columns = {"mean": [4], "one": [1, 4], "all": [1, 2, 3, 4]}
    for row in got:
        train, test = values[values[:, 0] < row["period"]], values[values[:, 0] == row["period"]]
        assert all(same_error(row[m], expected_error(train[:, c], test[:, c])) for m, c in columns.items())
    assert R.backtest(df.where("period = 1"), "period", models, "y") == []
    assert R.backtest(df.where("period = 0"), "period", models, "y") == []


def test_monthly_backtest_equals_a_fit_per_month(spark, sf001):
    got = markets.monthly_backtest(spark, sf001).collect()
    rows = markets.backtest_frame(spark, sf001).toPandas()
    assert len(got) == rows["month"].nunique() - 1
    own = markets.SD.MODEL_I_FEATURES
    features = {"rmse_baseline_mean": [], "rmse_model_i": own, "rmse_market": [*own, "n_recent", "mean_recent"]}
    for row in got:
        train, test = rows[rows["month"] < row["month"]], rows[rows["month"] == row["month"]]
        assert (row["n_train"], row["n_test"]) == (len(train), len(test))
        for name, columns in features.items():
            parts = [part[[*columns, "logerror"]].to_numpy(float) for part in (train, test)]
            assert same_error(row[name], expected_error(*parts))


def test_neighbourhoods_against_the_rest(spark):
    rng = random.Random(8)
    rows = [(rng.randrange(7), rng.randrange(7), rng.gauss(0, 1)) for _ in range(60)]
    rows += [(20, 20, 1.0), (20, 21, 1.0), (30, 30, 5.0), (None, None, 2.0), (-1, -1, 0.25), (-1, -1, 0.25)]
    df = spark.createDataFrame(rows, "x long, y long, v double")
    tests = ST.with_adjusted_p(ST.ttest_by_neighbourhood(df, "x", "y", "v"), "p_value", "adjusted").collect()
    assert len(tests) == len({r[:2] for r in rows} - {(None, None)})
    p_values = [r["p_value"] for r in tests if r["p_value"] is not None]
    for r in tests:
        cells = set(product(range(r["x"] - 1, r["x"] + 2), range(r["y"] - 1, r["y"] + 2)))
        near = [v for x, y, v in rows if (x, y) in cells]
        rest = [v for x, y, v in rows if (x, y) not in cells]
        assert r["n"] == sum((x, y) == (r["x"], r["y"]) for x, y, _ in rows) and r["n_around"] == len(near)
        assert math.isclose(r["mean_around"], np.mean(near), abs_tol=1e-12)
        if len(near) < 2 or len(set(near)) == 1:
            assert r["t_stat"] is None and r["p_value"] is None and r["adjusted"] is None
            continue
        t = (np.mean(near) - np.mean(rest)) / (np.std(near, ddof=1) / math.sqrt(len(near)))
        assert math.isclose(r["t_stat"], t, rel_tol=1e-9)
        beyond = [p * len(p_values) / sum(q <= p for q in p_values) for p in p_values if p >= r["p_value"]]
        assert math.isclose(r["adjusted"], min(beyond), rel_tol=1e-9)


def test_hotspots_cover_every_train_row(spark, sf001):
    found = markets.error_hotspots(spark, sf001).collect()
    assert sum(r["n"] for r in found) == markets.ErrorStudy(spark, sf001).train.count()
    assert all(r["n_around"] >= r["n"] for r in found) and {r["kind"] for r in found} <= {"high", "low", "none"}


def test_an_area_valued_too_high_is_found(spark):
    rows = [(0, i % 2, 0.5 + i % 7 / 100) for i in range(60)] + [(9, i, i % 5 / 100) for i in range(200)]
    df = spark.createDataFrame(rows, "x long, y long, v double")
    tests = ST.with_adjusted_p(ST.ttest_by_neighbourhood(df, "x", "y", "v"), "p_value", "adjusted").collect()
    assert {(r["x"], r["y"]) for r in tests if r["adjusted"] < 1e-6 and r["t_stat"] > 0} == {(0, 0), (0, 1)}
