"""Jobs over all homes, and their operators on small built rows against plain Python."""

from __future__ import annotations

import math
import random

from parcelscope.operators import impute, neighbours
from parcelscope.plans import homes


def test_counts_of_resembling_rows(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(["a", "b", None]), rng.choice([1900.0, 1903.5, 1905.0, 1909.0, float("nan"), None]),
         rng.choice([0.0, -5.0, 90.0, 99.0, 100.0, 110.0, 111.0, float("nan"), None]))
        for _ in range(400)
    ]
    df = spark.createDataFrame(rows, "place string, year double, area double")
    got = neighbours.count_resembling(df, df, ["place"], "year", 5, "area", 10).collect()

    def whole(r):
        return r[0] is not None and all(v is not None and not math.isnan(v) for v in r[1:])

    expected = {
        r: sum(whole(o) and o[0] == r[0] and abs(o[1] - r[1]) <= 5 and 10 * abs(o[2] - r[2]) <= r[2] for o in rows)
        for r in rows if whole(r)
    }
    found = {(r["place"], r["year"], r["area"]): r["n_resembling"] for r in got}
    assert len(found) == len(got) and found == {r: n for r, n in expected.items() if r[2] >= 0}


def test_filling_from_ever_wider_groups(spark):
    rows = [
        (1, 10, 1.0, "b", 5), (2, 10, 1.0, "a", None), (3, 10, 1.0, None, None), (4, None, 1.0, None, 7), (5, 20, 1.0, None, 7),
        (6, 20, float("nan"), None, None), (7, None, 2.0, None, None), (8, 30, 2.0, "B", 9), (9, 30, 2.0, "B", 9),
        (10, 30, 2.0, "B", 9),
    ]
    df = spark.createDataFrame(rows, "id int, zip int, county double, zoning string, quality int").selectExpr(
        "*", "cast(null as double) as never")
    got = impute.fill_from_groups(df, ["zoning", "quality", "never"], ["zip", "county"]).collect()
    assert {r["id"]: (r["zoning"], r["quality"], r["inferred"]) for r in got} == {
        1: ("b", 5, []), 2: ("a", 5, ["quality"]), 3: ("a", 5, ["zoning", "quality"]), 4: ("a", 7, ["zoning"]),
        5: ("a", 7, ["zoning"]), 6: ("B", 7, ["zoning", "quality"]), 7: ("B", 9, ["zoning", "quality"]),
        8: ("B", 9, []), 9: ("B", 9, []), 10: ("B", 9, []),
    }
    assert all(r["never"] is None for r in got)


def test_filling_an_empty_table(spark):
    df = spark.createDataFrame([], "zip int, zoning string")
    assert impute.fill_from_groups(df, ["zoning"], ["zip"]).columns == ["zip", "zoning", "inferred"]
    assert impute.fill_from_groups(df, ["zoning"], ["zip"]).count() == 0


def test_homes_without_a_measure_have_no_score(spark, sf001):
    needed = ["fips", *homes.SD.SCALED_MEASURES]
    rows = homes.single_unit_homes(spark, sf001).select("id", *needed).collect()
    scored = {r["id"]: r["prediction"] for r in homes.score_all_homes(spark, sf001).collect()}
    lacking = {r["id"] for r in rows if any(r[c] is None or math.isnan(r[c]) for c in needed)}
    assert lacking and lacking == {i for i, p in scored.items() if p is None}
