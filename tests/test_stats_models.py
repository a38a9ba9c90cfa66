"""Hypothesis tests, clustering and regression against hand-worked values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from parcelscope.operators import chart_data as V
from parcelscope.operators import cluster as K
from parcelscope.operators import profile as P
from parcelscope.operators import regression as R
from parcelscope.operators import stats as ST


def test_pearson_and_trend(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(range(1, 6), [2, 1, 4, 3, 5])], "x double, y double")
    r = ST.pearson_pairs(df, ["x", "y"]).first()
    assert math.isclose(r["r"], 0.8) and math.isclose(r["p_value"], 0.104088, rel_tol=1e-5)
    t = {(row["x_column"], row["y_column"]): row for row in V.pairwise_trend(df, ["x", "y"], ["x", "y"]).collect()}
    assert math.isclose(t[("x", "y")]["slope"], 0.8) and math.isclose(t[("x", "y")]["intercept"], 0.6)
    assert (t[("x", "x")]["slope"], t[("x", "x")]["intercept"]) == (1.0, 0.0)


def test_pearson_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, float(y)) for y in range(5)], "x double, y double")
    r = ST.pearson_pairs(df, ["x", "y"]).first()
    assert r["r"] is None and r["p_value"] is None and r["reject_null"] is False


def _ttest_frame(spark):
    rows = [("a", v) for v in (1.0, 2.0, 3.0)] + [("b", v) for v in (4.0, 5.0, 6.0)] + [("c", v) for v in (3.0, 4.0, 8.0)]
    return spark.createDataFrame(rows, "g string, x double")


def test_ttest_two_sided(spark):
    got = {r["category_value"]: r for r in ST.ttest_by_category(_ttest_frame(spark), ["g"], ["x"]).collect()}
    for level, t, p in (("a", -5.196152, 0.035099), ("b", 2.598076, 0.121690), ("c", 0.981981, 0.429648)):
        assert math.isclose(got[level]["t_stat"], t, rel_tol=1e-6)
        assert math.isclose(got[level]["p_value"], p, rel_tol=1e-5)
    assert [lvl for lvl, r in sorted(got.items()) if r["reject_null"]] == ["a"]


def test_ttest_greater(spark):
    df = _ttest_frame(spark)
    strict = ST.ttest_by_category(df, ["g"], ["x"], 0.05, "greater").collect()
    loose = {r["category_value"]: r["reject_null"] for r in ST.ttest_by_category(df, ["g"], ["x"], 0.10, "greater").collect()}
    assert not any(r["reject_null"] for r in strict)
    assert loose == {"a": False, "b": True, "c": False}
    one = ST.ttest_level_greater(df, "g", "b", "x", 0.10).first()
    assert one["reject_null"] is True and math.isclose(one["t_stat"], 2.598076, rel_tol=1e-6)


def test_chi_square_with_yates(spark):
    rows = [(False, False, 10), (False, True, 20), (True, False, 30), (True, True, 40)]
    tab = spark.createDataFrame(rows, "a boolean, b boolean, n long")
    r = ST.chi_square_2x2(tab, "a", "b").first()
    assert math.isclose(r["chi2"], 0.446429, rel_tol=1e-5) and r["dof"] == 1
    assert math.isclose(r["p_value"], 0.504036, rel_tol=1e-5) and r["reject_null"] is False


def test_kmeans_fixed_point(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (10.0, 0.0), (10.0, 2.0)], "a double, b double")
    fit = K.fit_kmeans(df, ["a", "b"], k=2, seed=1)
    assert fit.centres == [[0.0, 1.0], [10.0, 1.0]]
    summary = sorted(fit.summary(df).collect(), key=lambda r: r["cluster"])
    assert sum(r["sse"] for r in summary) == 4.0 and [r["n"] for r in summary] == [2, 2]


def test_kmeans_starts_differ_where_rows_share_their_features(spark):
    # 3,000 homes at each of twelve places: a sample drawn by place alone would see two of them.
    df = spark.range(36000).selectExpr("id", "cast(id % 12 as double) as a", "cast(id % 12 % 5 as double) as b")
    (_, cost, centres), = K.elbow(df, ["a", "b"], [12])
    assert len(centres) == 12 and cost < 1e-6


def test_kmeans_elbow_falls_with_every_further_cluster(spark):
    rng = np.random.default_rng(8)
    df = spark.createDataFrame([tuple(map(float, p)) for p in rng.random((600, 2))], "a double, b double")
    costs = [cost for _, cost, _ in K.elbow(df, ["a", "b"], range(2, 9))]
    assert costs == sorted(costs, reverse=True)


def test_equally_near_centres_share_no_row():
    (total,) = K.nearest_sums(np.array([[1.0], [3.0]]), [np.array([[0.0], [2.0]])])
    assert total[:, 0].tolist() == [1, 1] and total[:, 2].tolist() == [1, 3]


def test_kmeans_laws_on_planted_clusters(spark):
    rng = np.random.default_rng(5)
    pts = np.concatenate([rng.normal(c, 0.3, size=(60, 2)) for c in ((0, 0), (5, 5), (0, 8))])
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "a double, b double")
    fit = K.fit_kmeans(df, ["a", "b"], k=3, seed=739)
    labelled = fit.assign(df).collect()
    centres = np.array(fit.centres)
    for r in labelled:
        d = ((centres - np.array([r["a"], r["b"]])) ** 2).sum(axis=1)
        assert r["cluster"] == int(np.argmin(d))
    for i, c in enumerate(centres):
        members = np.array([[r["a"], r["b"]] for r in labelled if r["cluster"] == i])
        assert len(members) == 60 and np.allclose(members.mean(axis=0), c, atol=1e-9)


def test_linear_regression_recovers_plane_and_zeroes_constant(spark):
    pts = [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (1.0, 1.0), (2.0, 1.0)]
    df = spark.createDataFrame([(a, b, 0.0, 1 + 2 * a - 3 * b) for a, b in pts], "a double, b double, z double, y double")
    fit = R.fit_linear(df, ["a", "b", "z"], "y")
    assert np.allclose(fit.coefficients, [2.0, -3.0, 0.0], atol=1e-6) and math.isclose(fit.intercept, 1.0, abs_tol=1e-6)


def test_linear_regression_matches_numpy(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(400, 4))
    y = 0.5 + x @ np.array([1.0, -2.0, 0.25, 0.0]) + rng.normal(scale=0.1, size=400)
    df = spark.createDataFrame([tuple(map(float, list(r) + [t])) for r, t in zip(x, y)], "a double, b double, c double, d double, y double")
    fit = R.fit_linear(df, ["a", "b", "c", "d"], "y")
    beta, *_ = np.linalg.lstsq(np.column_stack([np.ones(400), x]), y, rcond=None)
    assert np.allclose([fit.intercept, *fit.coefficients], beta, atol=1e-8)
    scored = R.score(fit.predict(df), "y", "prediction", []).first()
    base = R.score(df.withColumn("p", F.lit(float(y.mean()))), "y", "p", []).first()
    assert scored["rmse"] <= base["rmse"]


def test_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 4.0)], "y double, p double")
    r = R.score(df, "y", "p", []).first()
    assert r["rmse"] == 1.0 and r["explained_variance"] == 1.0
    assert [x["residual"] for x in R.residuals(df, "y", "p").collect()] == [1.0, 1.0, 1.0]
    const = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "y double, p double")
    assert R.score(const, "y", "p", []).first()["explained_variance"] == 1.0


def test_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "y double")
    assert R.train_median(df, "y") == 2.5
    assert P.iqr_fences(df, "y").first()["q1"] == 1.75


def test_linear_fit_without_rows(spark):
    fit = R.fit_linear(spark.createDataFrame([], "a double, y double"), ["a"], "y")
    assert (fit.coefficients, fit.intercept) == ([0.0], 0.0)


def test_regression_keeps_its_digits_far_from_zero(spark):
    df = spark.range(200).selectExpr("id % 7 + 1e9 as a", "0.1 as still", "3 * (id % 7) + 5 as y")
    fit = R.fit_linear(df, ["a", "still"], "y")
    assert math.isclose(fit.coefficients[0], 3.0, rel_tol=1e-9) and fit.coefficients[1] == 0.0


def test_regression_refuses_missing_values(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 3.0), (4.0, 1.0)], "a double, y double")
    with pytest.raises(PythonException, match="missing"):
        R.fit_linear(df, ["a"], "y")


def test_pairs_use_rows_that_have_both_values(spark):
    rows = [(1.0, 2.0, None), (2.0, None, 5.0), (3.0, 7.0, float("nan")), (4.0, 8.0, 1.0)]
    df = spark.createDataFrame(rows, "x double, y double, z double")
    got = {(r["x"], r["y"]): r for r in ST.pair_sums(df, [("x", "y"), ("x", "z"), ("y", "z")]).collect()}
    assert [got[p]["n"] for p in (("x", "y"), ("x", "z"), ("y", "z"))] == [3, 2, 1]
    assert math.isclose(got["x", "y"]["sxy"], 29 / 3) and math.isclose(got["x", "z"]["sxy"], -4.0)
    none = ST.pearson_pairs(df.where("x > 9"), ["x", "y", "z"]).collect()
    assert [(r["correlation"], r["n"], r["r"]) for r in none] == [("x x y", 0, None), ("x x z", 0, None), ("y x z", 0, None)]


def test_quantile_sketches_are_made_once(spark):
    # The later passes over the values read the brackets instead of sketching again.
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").cast("double").alias("x"))
    plan = P.grouped_exact_quantiles(df, ["g"], "x")._jdf.queryExecution().optimizedPlan().toString()
    assert "percentile_approx" not in plan
