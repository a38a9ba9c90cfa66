"""Jobs on the small tables with nulls, repeated rows and repeated keys.

On these tables the 1% missing-value rule prunes most property columns, so only the
jobs that do not depend on which columns survive cleaning are compared with their
reference SQL; the cleaning jobs are checked against the rule itself.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from parcelscope.plans import jobs
from parcelscope.plans.reference_sql import REFERENCE_SQL

from conftest import data_root

ODD = os.path.join(data_root(), "odd")

pytestmark = pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd tables")


def test_clean_table_keeps_exactly_the_columns_the_rule_keeps(spark):
    decisions = jobs.sparse_column_prune(spark, ODD)
    kept = [r["column_name"] for r in decisions.where("kept").orderBy("position").collect()]
    clean = jobs.wrangle_clean_table(spark, ODD)
    dropped_later = {"fips", "calculatedbathnbr", "fullbathcnt", "finishedsquarefeet12", "assessmentyear", "roomcnt"}
    assert clean.columns == [c for c in kept if c not in dropped_later] + ["county"]
    rows = jobs.sparse_row_prune(spark, ODD).where("kept").count()
    assert clean.count() == rows
    if "fips" not in kept:
        assert clean.where(F.col("county").isNotNull()).count() == 0
