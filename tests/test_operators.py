"""Operator semantics on small frames the tests build, edge cases included."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from parcelscope.functions.columns import map_codes, right_closed_bins
from parcelscope.operators import chart_data as V
from parcelscope.operators import clean as C
from parcelscope.operators import features as FE
from parcelscope.operators import joins as J
from parcelscope.operators import profile as P
from parcelscope.operators import sampling as S
from parcelscope.sources.files import cached_acquire


def test_latest_per_key_keeps_ties_and_drops_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1), (1, 2), (2, 5), (2, 5), (3, None), (None, 9)], "key int, day int"
    )
    got = sorted(tuple(r) for r in J.latest_per_key(df, "key", "day").collect())
    assert got == [(1, 2), (2, 5), (2, 5)]


def test_latest_per_key_collapses_copies_only(spark):
    df = spark.createDataFrame(
        [(10, 1, 2, 0.5), (10, 1, 2, 0.5), (11, 1, 2, 0.7), (12, 1, 1, 0.1)],
        "id int, key int, day int, v double",
    )
    got = sorted(r["id"] for r in J.latest_per_key(df, "key", "day", record_id="id").collect())
    assert got == [10, 11]


def test_lookup_enrich_keeps_unknown_and_null_codes(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "code int")
    lookup = spark.createDataFrame([(1, "x")], "code int, desc string")
    got = {r["code"]: r["desc"] for r in J.lookup_enrich(df, [(lookup, "code", "desc")]).collect()}
    assert got == {1: "x", 2: None, None: None}


def test_null_profile_counts_nan_as_missing(spark):
    rows = [(float(i),) for i in range(31)] + [(float("nan"),)]
    df = spark.createDataFrame(rows, "x double")
    r = C.null_profile(df).first()
    assert (r["column_name"], r["position"], r["count_null"], r["percent_null"]) == ("x", 1, 1, 0.0312)


def test_sparse_columns_threshold_is_strict(spark):
    rows = [(1, 1 if i else None, None if i < 2 else 1) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    _, kept = C.drop_sparse_columns(df, 0.01)
    assert kept == ["a", "b"]


def test_sparse_columns_round_half_even_before_comparing(spark):
    df = spark.createDataFrame([(None if i < 199 else 1.0,) for i in range(20000)], "x double")
    d = C.sparse_column_decisions(df, 0.01).first()
    assert d["missing_share"] == 0.01 and d["kept"] is False


def test_sparse_rows(spark):
    df = spark.createDataFrame([(1, 1, 1, 1), (1, None, 1, 1), (None, None, 1, 1)], "a int, b int, c int, d int")
    assert C.drop_sparse_rows(df, 0.5).count() == 2


def test_county_codes(spark):
    df = spark.createDataFrame([(6037.0,), (6059.0,), (6111.0,), (9999.0,), (None,)], "fips double")
    got = [r[0] for r in df.select(map_codes(F.col("fips"), {6037: "Los Angeles", 6059: "Orange", 6111: "Ventura"})).collect()]
    assert got == ["Los Angeles", "Orange", "Ventura", None, None]


def test_right_closed_bins(spark):
    df = spark.createDataFrame([(y,) for y in (1870.0, 1940.0, 1975.0, 1980.0, 2020.0, 2021.0)], "y double")
    labels = ["old_homes", "war_post_war_homes", "eighties_homes", "new_homes"]
    got = [r[0] for r in df.select(right_closed_bins(F.col("y"), [1870, 1940, 1975, 1980, 2020], labels)).collect()]
    assert got == [None, "old_homes", "war_post_war_homes", "eighties_homes", "new_homes", None]


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    r = P.describe(df).first()
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 3.25)
    one = P.describe(spark.createDataFrame([(1.0,)], "x double")).first()
    assert one["std"] is None


BOX = [-20.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 12.0, 30.0]


def test_fences_outliers_and_whiskers(spark):
    df = spark.createDataFrame([(x,) for x in BOX], "x double")
    f = P.iqr_fences(df, "x").first()
    assert (f["q1"], f["q3"], f["lower"], f["upper"]) == (2.0, 6.0, -4.0, 12.0)
    flagged = C.flag_outliers(df, "x", f["lower"], f["upper"])
    assert sorted(r["x"] for r in flagged.where("is_outlier").collect()) == [-20.0, 30.0]
    box = V.box_summary_by_group(df, "x").first()
    assert (box["whisker_low"], box["whisker_high"], box["n_low"], box["n_high"]) == (1.0, 12.0, 1, 1)


def test_histogram_edges_and_last_bin(spark):
    df = spark.createDataFrame([(x,) for x in BOX], "x double")
    got = sorted((r["bin"], r["lower"], r["upper"], r["n"]) for r in V.histogram(df, "x", bins=5).collect())
    assert [g[3] for g in got] == [1, 6, 1, 1]
    assert [g[0] for g in got] == [1, 3, 4, 5]
    assert got[0][1] == -20.0 and got[-1][2] == 30.0


def test_complement_means_include_null_level(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 3.0), (None, 5.0)], "g string, x double")
    got = {r["g"]: r["mean_rest"] for r in P.complement_means(df, "g", "x").collect()}
    assert got == {"a": 4.0, "b": 3.0}


@pytest.mark.parametrize("n,expected", [(10, (5, 3, 2)), (100, (56, 24, 20)), (113, (62, 28, 23))])
def test_split_sizes(spark, n, expected):
    df = spark.range(n).withColumnRenamed("id", "k")
    out = S.ordered_split(df, S.hash_order_key(F.col("k"), 739, F.lit(0)), ["k"])
    counts = {r["subset"]: r["count"] for r in out.groupBy("subset").count().collect()}
    assert (counts.get("train", 0), counts.get("validate", 0), counts.get("test", 0)) == expected


def test_split_ignores_partitioning(spark):
    df = spark.range(500).withColumnRenamed("id", "k")
    def labels(frame):
        out = S.ordered_split(frame, S.hash_order_key(F.col("k"), 739, F.lit(0)), ["k"])
        return sorted((r["k"], r["subset"]) for r in out.collect())
    assert labels(df.repartition(1)) == labels(df.repartition(7))


def test_number_rows_with_heavy_ties_matches_a_sort(spark):
    import datetime as dt
    import random

    rnd = random.Random(5)
    rows = []
    for i in range(600):
        if i % 2 == 0:
            # Half the rows share one value; a quarter share a value and a key.
            v, k = 0.0, (7 if i % 4 == 0 else rnd.randint(0, 50))
        else:
            v, k = rnd.choice([None, float("nan"), rnd.uniform(-1, 1)]), rnd.randint(0, 50)
        rows.append((i, v, k, dt.date(2017, 1, 1 + (i % 3))))
    df = spark.createDataFrame(rows, "id int, v double, k long, d date")
    out = S.number_rows(df, ["v", "k", "d"], rows_per_bucket=20).collect()
    assert sorted(r["position"] for r in out) == list(range(1, len(rows) + 1))

    def rank(v):
        return (0, 0.0) if v is None else ((2, 0.0) if v != v else (1, v))

    got = [(rank(r["v"]), r["k"], r["d"]) for r in sorted(out, key=lambda r: r["position"])]
    assert got == sorted(got)


def test_number_rows_is_a_total_order(spark):
    df = spark.createDataFrame([(float(x % 37), x) for x in range(300)], "v double, k int").repartition(5)
    out = S.number_rows(df, ["v", "k"], rows_per_bucket=20).collect()
    assert sorted(r["position"] for r in out) == list(range(1, 301))
    ordered = sorted(out, key=lambda r: r["position"])
    assert [(r["v"], r["k"]) for r in ordered] == sorted((r["v"], r["k"]) for r in out)


def test_sample_is_exact_reproducible_and_seeded(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    a = sorted(r["k"] for r in S.sample_n(df.repartition(3), 50, seed=1).collect())
    b = sorted(r["k"] for r in S.sample_n(df.repartition(8), 50, seed=1).collect())
    c = sorted(r["k"] for r in S.sample_n(df, 50, seed=2).collect())
    assert len(a) == 50 and a == b and a != c
    assert S.sample_n(df.limit(7), 50).count() == 7


def test_one_hot_omits_first_level_and_null_is_zero(spark):
    df = spark.createDataFrame([("Los Angeles",), ("Orange",), ("Ventura",), (None,)], "county string")
    enc = FE.fit_one_hot(df, ["county"])
    got = [(r["county_Orange"], r["county_Ventura"]) for r in enc.transform(df).collect()]
    assert got == [(0, 0), (1, 0), (0, 1), (0, 0)]


def test_minmax_fit_apply_and_constant_column(spark):
    train = spark.createDataFrame([(10.0, 5.0), (20.0, 5.0), (30.0, 5.0)], "x double, c double")
    new = spark.createDataFrame([(40.0, 5.0)], "x double, c double")
    sc = FE.fit_minmax(train, ["x", "c"])
    assert [r["x_scaled"] for r in sc.transform(train).collect()] == [0.0, 0.5, 1.0]
    assert sc.transform(new).first()["x_scaled"] == 1.5
    assert {r["c_scaled"] for r in sc.transform(train).collect()} == {0.0}


def test_spatial_density_cells(spark):
    df = spark.createDataFrame([(34.012345, -118.123456), (34.019999, -118.120001), (None, 1.0)], "lat double, lon double")
    got = sorted(tuple(r) for r in V.spatial_density(df, "lon", "lat").collect())
    assert got == [(3401, -11813, 2)]


def test_crosstab_fills_zero_cells(spark):
    df = spark.createDataFrame([(True, True), (True, True), (False, True)], "a boolean, b boolean")
    got = sorted(tuple(r) for r in P.crosstab(df, "a", "b", [False, True], [False, True]).collect())
    assert got == [(False, False, 0), (False, True, 1), (True, False, 0), (True, True, 2)]


def test_value_shares_sum_to_one(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "c string")
    rows = P.value_shares(df, "c").collect()
    assert math.isclose(sum(r["share"] for r in rows), 1.0)
    assert [r["c"] for r in sorted(rows, key=lambda r: r["position"])] == ["a", "b"]


def test_dates_survive_latest_per_key(spark):
    df = spark.createDataFrame([(1, dt.date(2017, 1, 1)), (1, dt.date(2017, 12, 31))], "k int, d date")
    assert J.latest_per_key(df, "k", "d").first()["d"] == dt.date(2017, 12, 31)


def _skewed(spark):
    import random

    rnd = random.Random(7)
    # A third of the rows in one group, repeated values, a NaN and a null group.
    rows = [("hot" if i % 3 == 0 else f"g{i % 17}", float(rnd.randint(-50, 50)) / 7.0) for i in range(3000)]
    rows += [("solo", 2.0), ("nan", float("nan")), (None, 1.5), (None, 2.5)]
    return spark.createDataFrame(rows, "g string, x double")


def test_bracketed_quantiles_equal_exact_percentile(spark):
    df = _skewed(spark)
    fast = {r["g"]: r["_q"] for r in df.groupBy("g").agg(F.expr("percentile(nanvl(x, null), array(0.25, 0.5, 0.75))").alias("_q")).collect()}
    bracketed = {r["g"]: r["_q"] for r in P.grouped_exact_quantiles(df, ["g"], "x", accuracy=200).collect()}
    assert set(fast) == set(bracketed)
    for g, q in fast.items():
        if q is None:
            assert bracketed[g] is None
        else:
            assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for a, b in zip(q, bracketed[g])), g
    whole = P.grouped_exact_quantiles(df, [], "x", accuracy=200).collect()
    assert len(whole) == 1 and whole[0]["_q"] == P.quantile_table(df, [], "x").first()["_q"]


def test_bracketed_quantiles_with_heavy_ties_match_brute_force(spark):
    import random

    import numpy as np

    rnd = random.Random(11)
    # Most of the hot group repeats one value; small groups of one and two rows.
    rows = [("hot", 3.0 if rnd.random() < 0.8 else float(rnd.randint(0, 9))) for _ in range(4000)]
    rows += [("few", float(v)) for v in (5, 5, 5, 1, 9)]
    rows += [("one", 4.0), ("two", 1.0), ("two", 2.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)
    got = {r["g"]: r["_q"] for r in P.grouped_exact_quantiles(df, ["g"], "x", probs, accuracy=50).collect()}
    for g in ("hot", "few", "one", "two"):
        values = np.array([x for k, x in rows if k == g and x is not None])
        want = np.quantile(values, probs, method="linear")
        assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(got[g], want)), (g, got[g], want)
    assert got["empty"] is None


def test_describe_by_group_matches_one_pass_aggregates(spark):
    df = _skewed(spark)
    x, q = F.nanvl("x", F.lit(None).cast("double")), "percentile(nanvl(x, null), array(0.25, 0.5, 0.75))"
    plain = df.where("g is not null").groupBy("g").agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
        F.max(x).alias("max"), *(F.expr(q)[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))),
    )
    small = {r["g"]: r for r in plain.collect()}
    large = {r["g"]: r for r in P.describe_by_group(df, "g", "x").collect()}
    assert set(small) == set(large)
    for g in small:
        for c in ("count", "mean", "std", "min", "q25", "q50", "q75", "max"):
            a, b = small[g][c], large[g][c]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12), (g, c)


def test_latest_per_key_lets_adaptive_execution_split_a_hot_key(spark):
    import datetime as dt

    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # A third of the rows belong to one key, all on its latest date.
        df = spark.range(30000).select(
            F.col("id"),
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 2000 + 2).alias("k"),
            F.when(F.col("id") % 3 == 0, F.lit(dt.date(2017, 6, 1)))
            .otherwise(F.date_add(F.lit(dt.date(2017, 1, 1)), (F.col("id") % 90).cast("int"))).alias("d"),
        )
        out = J.latest_per_key(df, "k", "d", record_id="id")
        got = sorted(r["id"] for r in out.collect())
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    # Dates as days after 2017-01-01 (2017-06-01 is day 151).
    rows = [(i, 1 if i % 3 == 0 else i % 2000 + 2, 151 if i % 3 == 0 else i % 90) for i in range(30000)]
    latest: dict = {}
    for _, k, d in rows:
        latest[k] = max(latest.get(k, -1), d)
    want = sorted(i for i, k, d in rows if d == latest[k])
    assert got == want
    assert "SortMergeJoin(skew=true)" in plan


def test_cached_acquire_returns_the_same_types_on_a_hit(spark, tmp_path):
    built = []

    def build():
        built.append(1)
        return spark.createDataFrame([("010", 1, dt.date(2017, 1, 2)), (None, 2, None)], "code string, n int, day date")

    path = str(tmp_path / "cache")
    first, second = (cached_acquire(spark, build, path) for _ in range(2))
    assert len(built) == 1 and first.schema == second.schema
    assert sorted(second.collect(), key=lambda r: r["n"]) == [("010", 1, dt.date(2017, 1, 2)), (None, 2, None)]
    cached_acquire(spark, build, path, refresh=True)
    assert len(built) == 2


@pytest.mark.parametrize("n", [0, 1, 2, 7, 10, 301])
def test_split_sizes_with_copies_on_both_sides_of_a_cut(spark, n):
    # Three different rows and one hash for two of them: every cut falls among copies.
    rows = [(i % 3, None if i % 3 == 0 else i % 3) for i in range(n)]
    df = spark.createDataFrame(rows, "k long, v long")
    h = F.when(F.col("k") < 2, 5).otherwise(4_000_000_000)
    got = [(r["k"], r["subset"]) for r in S.ordered_split(df, h, ["k", "v"]).collect()]
    known = int(n * 0.8)
    train = int(known * 0.7)
    order = {"train": 0, "validate": 1, "test": 2}
    got.sort(key=lambda r: (r[0], order[r[1]]))
    assert [k for k, _ in got] == sorted(k for k, _ in rows)
    assert [s for _, s in got] == ["train"] * train + ["validate"] * (known - train) + ["test"] * (n - known)
