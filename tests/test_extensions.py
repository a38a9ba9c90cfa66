"""The study's further steps: separate regressions, outlier probabilities, all tests in one
table, other parameters."""

from __future__ import annotations

import math
import os
import random
from dataclasses import replace

import numpy as np
from parcelscope.operators import clean as C
from parcelscope.operators import stats as ST
from parcelscope.plans import run
from parcelscope.plans import study as SD
from parcelscope.plans.study import StudyParams


def test_segment_and_complement_hold_every_row_once(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,), ("a",), ("c",)], "kind string")
    segment, rest = C.segment_and_complement(df, "kind", ["a", "c"])
    assert sorted(r["kind"] for r in segment.collect()) == ["a", "a", "c"]
    assert {r["kind"] for r in rest.collect()} == {"b", None}
    segment, rest = C.segment_and_complement(df, "kind", [])
    assert segment.count() == 0 and rest.count() == 5


def test_stacked_results_fill_absent_fields_with_null(spark):
    one = spark.createDataFrame([(1, 0.5)], "n int, r double")
    two = spark.createDataFrame([("x", 1), ("x", 1)], "level string, n int")
    rows = ST.stack_results({"one": one, "two": two}, "test", ["level", "n", "r"]).collect()
    assert sorted(map(tuple, rows), key=str) == [("one", None, 1, 0.5), ("two", "x", 1, None), ("two", "x", 1, None)]


def log_loss(outcomes, scores):
    return -np.mean([math.log(s if o else 1 - s) for o, s in zip(outcomes, scores)])


def test_a_run_follows_its_parameters(spark, sf0001):
    counts = {}
    for factor in (1.5, 3.0):
        params = replace(StudyParams(), iqr_k=factor, rest_share=0.5)
        manifest = run.error_study_run(spark, sf0001, stages=["split", "explore"], params=params).collect()
        path = {r["output"]: r["path"] for r in manifest}
        counts[factor] = spark.read.parquet(path["flag_train_outliers"]).where("is_outlier").count()
        sizes = {r["subset"]: r["rows"] for r in spark.read.parquet(path["split_summary"]).collect()}
        assert abs(sizes["test"] - sum(sizes.values()) / 2) <= 1
    assert counts[1.5] > counts[3.0] > 0
