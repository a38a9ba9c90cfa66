"""Least-squares regression, constant baselines and error metrics.

Executors add up the cross-products of all features together, the driver solves the small
system of each model. Scoring is one grouped
aggregate over every model and subset.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.profile import quantile_table


@dataclass
class LinearFit:
    features: list[str]
    coefficients: list[float]
    intercept: float

    def prediction(self) -> Column:
        """The fitted line as a Spark expression (no vector column, stays in codegen)."""
        expr = F.lit(float(self.intercept))
        for f, b in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(b)) * F.col(f).cast("double")
        return expr

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        return df.withColumn(name, self.prediction())

    def terms(self, spark) -> DataFrame:
        """One row per feature plus ``intercept``: ``term``, ``coefficient``."""
        rows = list(zip(self.features, map(float, self.coefficients))) + [("intercept", float(self.intercept))]
        return spark.createDataFrame(rows, "term string, coefficient double")


def fit_linears(df: DataFrame, models: Mapping[str, Sequence[str]], label: str) -> dict[str, LinearFit]:
    """Unpenalised least squares with an intercept for each named list of features.

    The means, deviations and correlations of all features together are gathered from the
    rows once, however many models use them; each model then solves its own small part.
    A feature that is constant on the fitting rows gets coefficient 0, and of features that
    determine each other exactly the smallest coefficients are taken. Without rows
    everything is 0. Predictions do not depend on feature scaling.
    """
    names = list(dict.fromkeys(f for features in models.values() for f in features))
    found = _moments(df.select(*(F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate([*names, label]))))
    if found is None:
        return {m: LinearFit(list(features), [0.0] * len(features), 0.0) for m, features in models.items()}
    mean, products, varies = found
    deviation = np.where(varies, np.sqrt(np.diag(products)), 1.0)
    alike = products / np.outer(deviation, deviation)
    fits = {}
    for model, features in models.items():
        at = [names.index(f) for f in features]
        varying = [i for i in at if varies[i] and varies[-1]]
        slopes = np.zeros(len(mean))
        if varying:
            solved = np.linalg.lstsq(alike[np.ix_(varying, varying)], alike[varying, -1], rcond=1e-12)[0]
            slopes[varying] = solved * deviation[-1] / deviation[varying]
        fits[model] = LinearFit(list(features), slopes[at].tolist(), float(mean[-1] - slopes[at] @ mean[at]))
    return fits


def _moments(points: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Means of all columns, their cross-products around the means, and which columns vary,
    from one pass over the rows; None without rows.

    Values are taken relative to those of some row, so that columns far from 0 keep their digits.
    """
    some = points.first()
    if some is None:
        return None
    origin = np.nan_to_num(np.array(some, dtype=float))
    names = [f"p{i}" for i in range(len(origin) + 1)]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, low, high = np.zeros((len(names), len(names))), np.inf, -np.inf
        for batch in batches:
            if len(batch):
                rows = np.column_stack([np.ones(len(batch)), batch.to_numpy(dtype=float) - origin])
                if not np.isfinite(rows).all():
                    raise ValueError("a regression needs rows without missing values")
                total += rows.T @ rows
                low, high = np.minimum(low, rows.min(axis=0)), np.maximum(high, rows.max(axis=0))
        yield pd.DataFrame(total, columns=names).assign(low=low, high=high, line=range(len(names)))

    schema = ", ".join(f"{c} double" for c in (*names, "low", "high")) + ", line int"
    # One line per column reaches the driver.
    lines = points.mapInPandas(add_up, schema).groupBy("line").agg(
        *(F.sum(c).alias(c) for c in names), F.min("low").alias("low"), F.max("high").alias("high")
    ).orderBy("line").toPandas()
    total = lines[names].to_numpy()
    offset = total[0, 1:] / total[0, 0]
    products = total[1:, 1:] - total[0, 0] * np.outer(offset, offset)
    return origin + offset, products, (lines["low"] < lines["high"]).to_numpy()[1:]


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> LinearFit:
    """One regression of :func:`fit_linears`."""
    return fit_linears(df, {"fit": features}, label)["fit"]


def backtest(df: DataFrame, period: str, models: Mapping[str, Sequence[str]], label: str) -> list[dict]:
    """The root mean squared error of each model in every period, fitted on the rows of all
    earlier periods; ``models`` names the features of each, none for a constant.

    One aggregate gives the cross-products of all features per period. Their running totals
    are all that a fit needs, and a period's own products all that its errors need, so the
    rows are read once, however many periods there are. Returns one dict per period with
    earlier rows: ``period``, ``n_train``, ``n_test`` and an error per model.

    A feature that is constant on the earlier rows gets coefficient 0. Where the others
    determine each other, the error is None. Missing values are not allowed; features far
    from 0 for their spread lose digits.
    """
    names = list(dict.fromkeys(f for features in models.values() for f in features))
    columns = [F.lit(1.0), *(F.col(c).cast("double") for c in [*names, label])]
    upper = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    rows = df.groupBy(period).agg(
        F.array(*(F.sum(columns[i] * columns[j]) for i, j in upper)).alias("products"),
        F.array(*map(F.min, columns)).alias("low"),
        F.array(*map(F.max, columns)).alias("high"),
    ).orderBy(period).collect()
    earlier, low, high = np.zeros((len(columns), len(columns))), np.inf, -np.inf
    results = []
    for row in rows:
        own = np.zeros_like(earlier)
        for (i, j), total in zip(upper, row["products"]):
            own[i, j] = own[j, i] = total
        if earlier[0, 0]:
            errors = {}
            for model, features in models.items():
                at = [i for i in (1 + names.index(f) for f in features) if low[i] < high[i]]
                line = _line(earlier, at)
                errors[model] = None if line is None else float(np.sqrt(max(line @ own @ line, 0) / own[0, 0]))
            results.append({"period": row[period], "n_train": int(earlier[0, 0]), "n_test": int(own[0, 0]), **errors})
        earlier, low, high = earlier + own, np.minimum(low, row["low"]), np.maximum(high, row["high"])
    return results


def _line(products: np.ndarray, at: Sequence[int]) -> np.ndarray | None:
    """Weights of the intercept, the features and the label that give a row's residual, from
    the cross-products of the fitting rows; None if the features ``at`` are dependent."""
    mean = products[0] / products[0, 0]
    centred = products - products[0, 0] * np.outer(mean, mean)
    line = np.zeros(len(products))
    line[-1] = 1
    if at:
        deviation = np.sqrt(np.diag(centred)[at])
        alike = centred[np.ix_(at, at)] / np.outer(deviation, deviation)
        if not np.isfinite(alike).all() or np.linalg.eigvalsh(alike)[0] < 1e-10:
            return None
        line[at] = -np.linalg.solve(alike, centred[at, -1] / deviation) / deviation
    line[0] = -line[1:] @ mean[1:]
    return line


def train_mean(df: DataFrame, label: str) -> float:
    return df.agg(F.avg(F.col(label).cast("double"))).first()[0]


def train_median(df: DataFrame, label: str) -> float:
    """Median interpolating between the two middle values for an even count."""
    return quantile_table(df, [], label, (0.5,)).first()["_q"][0]


def rmse(actual: Column, predicted: Column) -> Column:
    diff = actual - predicted
    return F.sqrt(F.avg(diff * diff))


def explained_variance(actual: Column, predicted: Column) -> Column:
    """1 − var_pop(actual − predicted) / var_pop(actual); when the actual values do not
    vary it is 1 for zero residual variance and 0 otherwise."""
    resid_var = F.var_pop(actual - predicted)
    y_var = F.var_pop(actual)
    return F.when(y_var == 0, F.when(resid_var == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        F.lit(1.0) - resid_var / y_var
    )


def score(df: DataFrame, label: str, prediction: str, by: Sequence[str]) -> DataFrame:
    """``n``, ``rmse`` and ``explained_variance`` per group of ``by``."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        rmse(y, p).alias("rmse"),
        explained_variance(y, p).alias("explained_variance"),
    )


def residuals(df: DataFrame, label: str, prediction: str, name: str = "residual") -> DataFrame:
    """Per-row prediction minus actual."""
    return df.withColumn(name, F.col(prediction) - F.col(label))
