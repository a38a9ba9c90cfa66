"""Jobs without reference SQL, checked on the sf0.01 tables against brute-force numpy
computations over their (SQL-checked) inputs, exact round trips, or the laws their
results must satisfy."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from parcelscope.plans import jobs, run
from parcelscope.plans import study as SD


def _floats(rows, column):
    return np.array([np.nan if r[column] is None else float(r[column]) for r in rows])


@pytest.fixture(scope="module")
def clean_rows(spark, sf001):
    return jobs.wrangle_clean_table(spark, sf001).collect()


@pytest.fixture(scope="module")
def encoded(spark, sf001):
    return jobs.scale_and_encode(spark, sf001).collect()


def _train_matrix(encoded, features):
    train = [r for r in encoded if r["subset"] == "train"]
    return train, np.array([[float(r[f]) for f in features] for r in train])


def test_describe_clean_matches_numpy(spark, sf001, clean_rows):
    got = {r["column_name"]: r for r in jobs.describe_clean(spark, sf001).collect()}
    numeric = [f.name for f in jobs.wrangle_clean_table(spark, sf001).schema.fields
               if f.dataType.typeName() in ("long", "integer", "double")]
    assert set(got) == set(numeric)
    for c in numeric:
        x = _floats(clean_rows, c)
        x = x[~np.isnan(x)]
        row = got[c]
        assert row["count"] == len(x)
        q25, q50, q75 = np.quantile(x, [0.25, 0.5, 0.75], method="linear")
        want = {"mean": x.mean(), "std": x.std(ddof=1), "min": x.min(), "q25": q25, "q50": q50,
                "q75": q75, "max": x.max()}
        for k, v in want.items():
            assert math.isclose(row[k], v, rel_tol=1e-9, abs_tol=1e-9), (c, k, row[k], v)


def test_sample_rows_is_an_exact_reproducible_sub_multiset(spark, sf001, clean_rows):
    first = jobs.sample_rows(spark, sf001).collect()
    again = jobs.sample_rows(spark, sf001).collect()
    other = jobs.sample_rows(spark, sf001, seed=1).collect()
    assert len(first) == min(1000, len(clean_rows))
    population = Counter(tuple(r) for r in clean_rows)
    drawn = Counter(tuple(r) for r in first)
    assert all(population[k] >= n for k, n in drawn.items())
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)
    assert drawn != Counter(tuple(r) for r in other)


def test_csv_round_trip_returns_the_clean_table(spark, sf001, clean_rows):
    back = jobs.csv_round_trip(spark, sf001)
    assert back.schema == jobs.wrangle_clean_table(spark, sf001).schema

    def norm(r):
        return tuple(None if v == "" else v for v in r)

    assert Counter(norm(r) for r in back.collect()) == Counter(norm(r) for r in clean_rows)


def test_features_and_target_align_with_encoded_train_rows(spark, sf001, encoded):
    got = jobs.features_and_target(spark, sf001).collect()
    train = [r for r in encoded if r["subset"] == "train"]
    want = Counter((r["parcelid"], r["logerror"], tuple(float(r[f]) for f in SD.MODEL_I_FEATURES)) for r in train)
    assert Counter((r["parcelid"], r["label"], tuple(r["features"])) for r in got) == want


def _flagged_train(spark, sf001):
    return [r for r in jobs.flag_train_outliers(spark, sf001).collect() if r["subset"] == "train"]


def test_county_outlier_chi_square_matches_numpy(spark, sf001):
    rows = _flagged_train(spark, sf001)
    table = np.zeros((2, 2))
    for r in rows:
        table[int(bool(r["is_outlier"])), int(r["county"] == "Los Angeles")] += 1
    n = table.sum()
    expected = np.outer(table.sum(axis=1), table.sum(axis=0)) / n
    chi2 = (np.maximum(np.abs(table - expected) - 0.5, 0.0) ** 2 / expected).sum()
    p = math.erfc(math.sqrt(chi2 / 2.0))  # upper tail of chi-square with one degree of freedom
    got = jobs.county_outlier_chi_square(spark, sf001).first()
    assert got["n"] == n and got["dof"] == 1
    assert math.isclose(got["chi2"], chi2, rel_tol=1e-9)
    assert math.isclose(got["p_value"], p, rel_tol=1e-6, abs_tol=1e-12)
    assert got["reject_null"] == (p < 0.05)


def _t_two_sided_p(t: float, dof: int) -> float:
    """Two-sided Student-t tail by numerical integration of the density."""
    log_norm = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - 0.5 * math.log(dof * math.pi)
    a = abs(t)
    # Substitute x = a + u / (1 - u) to integrate the tail over a finite interval.
    u = np.linspace(0.0, 1.0, 2_000_001)[:-1]
    x = a + u / (1.0 - u)
    dens = np.exp(log_norm - (dof + 1) / 2 * np.log1p(x * x / dof)) / (1.0 - u) ** 2
    return float(2.0 * np.trapezoid(dens, u))


def test_orange_logerror_greater_matches_numpy(spark, sf001):
    train = [r for r in jobs.split_clean_table(spark, sf001).collect() if r["subset"] == "train"]
    orange = np.array([r["logerror"] for r in train if r["county"] == "Orange"])
    rest = np.array([r["logerror"] for r in train if r["county"] != "Orange"])
    n = len(orange)
    t = (orange.mean() - rest.mean()) / (orange.std(ddof=1) / math.sqrt(n))
    p = _t_two_sided_p(t, n - 1)
    got = jobs.orange_logerror_greater(spark, sf001).first()
    assert (got["category_column"], got["category_value"], got["measure"], got["n"]) == ("county", "Orange", "logerror", n)
    assert math.isclose(got["t_stat"], t, rel_tol=1e-9)
    assert math.isclose(got["p_value"], p, rel_tol=1e-5, abs_tol=1e-9)
    assert got["reject_null"] == (p / 2 < 0.05 and t > 0)


def test_approx_logerror_fences_within_stated_rank_error(spark, sf001):
    from parcelscope.sources import tables as T

    records = {r["id"]: r["logerror"] for r in T.read_predictions(spark, sf001).select("id", "logerror").collect()}
    x = np.sort(np.array([v for v in records.values() if v is not None]))
    got = jobs.approx_logerror_fences(spark, sf001).first()
    n = len(records)
    assert got["n"] == n
    for p, q in ((0.25, got["q1"]), (0.75, got["q3"])):
        lo_rank, hi_rank = np.searchsorted(x, q, "left"), np.searchsorted(x, q, "right")
        assert lo_rank <= math.ceil(p * n + 0.001 * n) and hi_rank >= math.floor(p * n - 0.001 * n)
    iqr = got["q3"] - got["q1"]
    assert math.isclose(got["lower"], got["q1"] - 1.5 * iqr) and math.isclose(got["upper"], got["q3"] + 1.5 * iqr)


@pytest.mark.parametrize("job,features", [(jobs.geo_kmeans, SD.GEO_CLUSTER_FEATURES),
                                           (jobs.non_geo_kmeans, SD.NON_GEO_CLUSTER_FEATURES)])
def test_kmeans_result_is_a_fixed_point(spark, sf001, encoded, job, features):
    got = sorted(job(spark, sf001).collect(), key=lambda r: r["cluster"])
    _, x = _train_matrix(encoded, features)
    centres = np.array([r["centre"] for r in got])
    assert [r["cluster"] for r in got] == list(range(6))
    assert [list(c) for c in centres] == sorted(list(c) for c in centres)
    d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    label = d2.argmin(axis=1)
    for r in got:
        mine = x[label == r["cluster"]]
        assert r["n"] == len(mine) > 0
        assert np.allclose(mine.mean(axis=0), centres[r["cluster"]], atol=1e-6)
        assert math.isclose(r["sse"], ((mine - centres[r["cluster"]]) ** 2).sum(), rel_tol=1e-6, abs_tol=1e-6)
    assert sum(r["n"] for r in got) == len(x)


def _least_squares(encoded):
    train, x = _train_matrix(encoded, SD.MODEL_I_FEATURES)
    y = np.array([r["logerror"] for r in train])
    design = np.column_stack([x, np.ones(len(x))])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    return beta


def test_logerror_histogram_matches_numpy_binning(spark, sf001):
    rows = _flagged_train(spark, sf001)
    x = np.array([r["logerror"] for r in rows])
    flags = np.array([bool(r["is_outlier"]) for r in rows])
    n, lo, hi = len(x), x.min(), x.max()
    q1, q3 = np.quantile(x, [0.25, 0.75], method="linear")
    w = (hi - lo) / (math.log2(n) + 1)
    if q3 - q1 > 0:
        w = min(w, 2 * (q3 - q1) * n ** (-1 / 3))
    b = max(1, math.ceil((hi - lo) / w))
    edges = np.array([lo + i * (hi - lo) / b for i in range(b)])
    bins = np.minimum(np.searchsorted(edges, x, side="right"), b)
    want = Counter(zip(flags.tolist(), bins.tolist()))
    got = jobs.logerror_histogram(spark, sf001).collect()
    assert Counter({(r["is_outlier"], r["bin"]): r["n"] for r in got}) == want
    for r in got:
        assert math.isclose(r["lower"], edges[r["bin"] - 1], rel_tol=1e-12, abs_tol=1e-15)
        assert math.isclose(r["upper"], hi if r["bin"] == b else edges[r["bin"]], rel_tol=1e-12, abs_tol=1e-15)


def test_approx_quartiles_by_zip_within_stated_rank_error(spark, sf001):
    raw = jobs.acquire_raw_table(spark, sf001).select("regionidzip", "logerror").collect()
    by_zip: dict = {}
    for r in raw:
        if r["regionidzip"] is not None:
            by_zip.setdefault(r["regionidzip"], []).append(r["logerror"])
    got = {r["regionidzip"]: r for r in jobs.approx_logerror_quartiles_by_zip(spark, sf001).collect()}
    assert set(got) == set(by_zip)
    for z, values in by_zip.items():
        x = np.sort(np.array(values, dtype=float))
        n = len(x)
        assert got[z]["n"] == n
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            q = got[z][col]
            first, last = np.searchsorted(x, q, "left") + 1, np.searchsorted(x, q, "right")
            assert last >= first, (z, col)
            assert first <= math.ceil(p * n + 0.01 * n) and last >= math.floor(p * n - 0.01 * n), (z, col)


def test_approx_distinct_parcels_by_month_within_five_percent(spark, sf001):
    from parcelscope.sources import tables as T

    records = {}
    for r in T.read_predictions(spark, sf001).collect():
        if r["parcelid"] is not None and r["transactiondate"] is not None:
            records[r["id"]] = r
    counts: dict = {}
    parcels: dict = {}
    for r in records.values():
        month = r["transactiondate"].replace(day=1)
        counts[month] = counts.get(month, 0) + 1
        parcels.setdefault(month, set()).add(r["parcelid"])
    got = {r["month"]: r for r in jobs.approx_distinct_parcels_by_month(spark, sf001).collect()}
    assert set(got) == set(counts)
    for m in counts:
        assert got[m]["n_records"] == counts[m]
        assert abs(got[m]["distinct_parcels"] - len(parcels[m])) <= 0.05 * len(parcels[m])


def test_assign_nearest_centre_matches_numpy(spark, sf001, encoded):
    split = jobs.split_clean_table(spark, sf001).collect()
    feats = SD.NON_GEO_CLUSTER_FEATURES
    county_of = {}
    for r in split:
        county_of.setdefault((r["parcelid"], r["subset"], r["logerror"]), r["county"])
    sums: dict = {}
    for r in encoded:
        c = county_of[(r["parcelid"], r["subset"], r["logerror"])]
        if r["subset"] == "train" and c is not None:
            sums.setdefault(c, []).append([float(r[f]) for f in feats])
    centres = np.array([np.mean(sums[c], axis=0) for c in sorted(sums)])
    got = Counter()
    for r in jobs.assign_nearest_centre(spark, sf001).collect():
        got[(r["parcelid"], r["subset"], r["cluster"], round(r["distance"], 9))] += 1
    want = Counter()
    for r in encoded:
        d = np.sqrt(((np.array([float(r[f]) for f in feats]) - centres) ** 2).sum(axis=1))
        want[(r["parcelid"], r["subset"], int(d.argmin()), round(float(d.min()), 9))] += 1
    assert got == want


def _year_dummies(year, edges):
    """Indicators of the right-closed bins after the first; years outside give zeros."""
    return [1.0 if year is not None and lo < year <= hi else 0.0 for lo, hi in zip(edges[1:-1], edges[2:])]


def _nearest(x, centres):
    return ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)


def test_ttest_by_cluster_greater_matches_numpy(spark, sf001, encoded):
    centres = np.array([r["centre"] for r in sorted(jobs.non_geo_kmeans(spark, sf001).collect(), key=lambda r: r["cluster"])])
    train, x = _train_matrix(encoded, SD.NON_GEO_CLUSTER_FEATURES)
    label = _nearest(x, centres)
    y = np.array([r["logerror"] for r in train])
    got = {(r["category_column"], r["category_value"], r["measure"]): r
           for r in jobs.ttest_by_cluster_greater(spark, sf001).collect()}
    for c in range(len(centres)):
        mine, rest = y[label == c], y[label != c]
        t = (mine.mean() - rest.mean()) / (mine.std(ddof=1) / math.sqrt(len(mine)))
        row = got[("cluster", str(c), "logerror")]
        assert row["n"] == len(mine)
        assert math.isclose(row["t_stat"], t, rel_tol=1e-9)
        p = _t_two_sided_p(t, len(mine) - 1)
        assert math.isclose(row["p_value"], p, rel_tol=1e-5, abs_tol=1e-9)
        assert row["reject_null"] == (p / 2 < 0.05 and t > 0)


def test_kmeans_elbow_covers_both_sets_and_every_k(spark, sf001, encoded):
    got = jobs.kmeans_elbow(spark, sf001).collect()
    assert sorted((r["feature_set"], r["k"]) for r in got) == sorted(
        (s, k) for s in ("geo", "non_geo") for k in range(2, 20))
    for name, feats in (("geo", SD.GEO_CLUSTER_FEATURES), ("non_geo", SD.NON_GEO_CLUSTER_FEATURES)):
        _, x = _train_matrix(encoded, feats)
        total = ((x - x.mean(axis=0)) ** 2).sum()
        fits = {r["k"]: r for r in got if r["feature_set"] == name}
        for k, r in fits.items():
            centres = np.array(r["centres"])
            apart = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2)
            assert len(centres) == k and math.isclose(r["sse"], apart.min(axis=1).sum(), rel_tol=1e-9)
            # The centres are close to the means of their rows.
            nearest = apart.argmin(axis=1)
            means = np.array([x[nearest == i].mean(axis=0) for i in range(k)])
            assert np.abs(means - centres).max() < 2e-3
        assert fits[19]["sse"] < fits[6]["sse"] < fits[2]["sse"] < total


def test_cluster_profile_matches_numpy(spark, sf001):
    train = jobs._labelled_train(jobs._study(spark, sf001)).toPandas()
    got = {(r["clustering"], r["cluster"]): r for r in jobs.cluster_profile(spark, sf001).collect()}
    assert len(got) == sum(train[label].nunique() for label in ("cluster", "cluster_geo"))
    for (label, cluster), row in got.items():
        inside = train[label] == cluster
        assert row["n"] == inside.sum() and math.isclose(row["share"], inside.mean())
        for m in ("logerror", "taxvaluedollarcnt", "yearbuilt"):
            x, others = train.loc[inside, m].astype(float), train.loc[~inside, m].astype(float)
            quartiles = [row[f"{q}_{m}"] for q in ("q1", "median", "q3")]
            assert np.allclose([row[f"mean_{m}"], *quartiles], [x.mean(), *np.percentile(x, [25, 50, 75])])
            if len(x) > 1 and x.std() > 0:
                t = (x.mean() - others.mean()) / (x.std() / math.sqrt(len(x)))
                assert math.isclose(row[f"t_stat_{m}"], t, rel_tol=1e-6, abs_tol=1e-9)
                assert row[f"greater_{m}"] == (t > 0 and row[f"p_value_{m}"] / 2 < 0.05)
