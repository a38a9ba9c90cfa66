"""parcelscope: find out what drives the errors of a valuation model, on Spark.

The package is a set of column-name-agnostic DataFrame operators (joins, cleaning,
profiling, splitting, feature engineering, hypothesis tests, clustering, regression and
chart data) plus one preset, :mod:`parcelscope.plans.study`, that wires them into the
home-valuation error study: take each parcel's latest sale records, attach the parcel's
attributes, clean, split, explore, cluster and model ``logerror``.
"""

__version__ = "0.1.0"
