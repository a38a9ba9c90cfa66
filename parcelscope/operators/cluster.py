"""k-means clustering with several starts in the same passes over the rows.

A pass assigns every row to its nearest centre and sums up the rows of each centre, for any
number of fits at once: ten random starts, or all cluster counts of an elbow curve, cost as
many passes as the slowest of them alone. Tasks return one partial sum per centre, so only
the centres ever reach the driver. A finished fit is a fixed point: every row is at its
nearest centre and every centre is the mean of its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.sampling import sample_n

# Centres of features scaled to 0-1 that move less than this have come to rest, and the steps in which several starts
# are compared.
MOVEMENT = 1e-3
SHORT_RUN = 20
# Rows among which the first centres are chosen, and the moves they make there at most.
SEED_ROWS = 5000
SEED_STEPS = 100
# Rows whose distances are held at once, few enough for the processor's cache.
BLOCK_ROWS = 2000


def squared_distance(features: Sequence[str], centre: Sequence[float]) -> Column:
    terms = [(F.col(f).cast("double") - F.lit(float(c))) ** 2 for f, c in zip(features, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_centre(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Struct ``(d2, cluster)`` of the nearest centre: the minimum over ``(squared
    distance, id)`` pairs, so equal distances go to the lower id."""
    pairs = [
        F.struct(squared_distance(features, c).alias("d2"), F.lit(i).alias("cluster"))
        for i, c in enumerate(centres)
    ]
    return F.array_min(F.array(*pairs))


def assign_nearest(
    df: DataFrame, features: Sequence[str], centres: Sequence[Sequence[float]], name: str = "cluster",
    distance: str | None = None,
) -> DataFrame:
    """Label each row with the id of the nearest supplied centre (and optionally the
    Euclidean distance to it). A projection only: no shuffle."""
    near = nearest_centre(features, centres)
    out = df.withColumn("_near", near).withColumn(name, F.col("_near.cluster").cast("int"))
    if distance:
        out = out.withColumn(distance, F.sqrt(F.col("_near.d2")))
    return out.drop("_near")


@dataclass
class KMeansResult:
    features: list[str]
    centres: list[list[float]]
    iterations: int

    def assign(self, df: DataFrame, name: str = "cluster", distance: str | None = None) -> DataFrame:
        return assign_nearest(df, self.features, self.centres, name, distance)

    def summary(self, df: DataFrame, name: str = "cluster") -> DataFrame:
        """One row per cluster: ``cluster``, ``n``, ``centre`` (mean of its rows, as an
        array in feature order) and ``sse`` (summed squared distance of its rows to the
        centre). One aggregate with ``k`` groups."""
        near = nearest_centre(self.features, self.centres)
        means = [F.avg(F.col(f).cast("double")).alias(f"_m{i}") for i, f in enumerate(self.features)]
        grouped = (
            df.withColumn("_near", near)
            .groupBy(F.col("_near.cluster").cast("int").alias(name))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("_near.d2").alias("sse"), *means)
        )
        centre = F.array(*[F.col(f"_m{i}") for i in range(len(self.features))])
        return grouped.select(
            name, F.col("n").cast("long").alias("n"), centre.alias("centre"), F.col("sse").cast("double")
        )


def nearest_sums(rows: np.ndarray, fits: Sequence[np.ndarray]) -> list[np.ndarray]:
    """For each set of centres one line per centre over the ``rows`` nearest to it (equal
    distances go to the first): their number, their summed squares and the sum of each feature."""
    totals = [np.zeros((len(centres), rows.shape[1] + 2)) for centres in fits]
    for start in range(0, len(rows), BLOCK_ROWS):
        block = rows[start : start + BLOCK_ROWS]
        moments = np.column_stack([np.ones(len(block)), (block**2).sum(axis=1), block])
        across = np.ascontiguousarray(block.T)
        for centres, total in zip(fits, totals):
            # Squared distance less the row's own square, which is the same for every centre.
            distance = (centres**2).sum(axis=1)[:, None] - (2 * centres) @ across
            nearest = distance == distance.min(axis=0)
            if np.count_nonzero(nearest) > len(block):
                nearest &= nearest.cumsum(axis=0) == 1
            total += nearest.astype(float) @ moments
    return totals


def moved(fits: Sequence[np.ndarray], totals: Sequence[np.ndarray]) -> tuple[list[np.ndarray], list[float]]:
    """From the sums of :func:`nearest_sums`: the mean of each centre's rows (a centre without
    rows stays), and each fit's summed squared distance of all rows to the nearest given centre."""
    means, costs = [], []
    for centres, total in zip(fits, totals):
        n, squares, sums = total[:, :1], total[:, 1], total[:, 2:]
        means.append(np.where(n > 0, sums / np.maximum(n, 1), centres))
        costs.append(float(np.maximum(squares + (centres * (n * centres - 2 * sums)).sum(axis=1), 0).sum()))
    return means, costs


def spread_rows(rows: np.ndarray, ks: Sequence[int], seed: int) -> list[np.ndarray]:
    """First centres for a fit of each size in ``ks``: rows far apart from each other, chosen
    at random with a chance that grows with the squared distance to those already chosen."""
    rng = np.random.default_rng(seed)
    fits = []
    for k in ks:
        chosen = [rows[rng.integers(len(rows))]]
        far = ((rows - chosen[0]) ** 2).sum(axis=1)
        while len(chosen) < k and far.sum() > 0:
            chosen.append(rows[rng.choice(len(rows), p=far / far.sum())])
            far = np.minimum(far, ((rows - chosen[-1]) ** 2).sum(axis=1))
        fits.append(np.array(chosen))
    return fits


def seed_rows(df: DataFrame, features: Sequence[str], seed: int) -> np.ndarray:
    """The features of ``SEED_ROWS`` rows, drawn by all columns of ``df``. Only the starting
    points of a fit depend on them."""
    rows = sample_n(df, SEED_ROWS, seed).select(*(F.col(f).cast("double") for f in features))
    return rows.toPandas().to_numpy(dtype=float)


def rested_starts(rows: np.ndarray, ks: Sequence[int], seed: int, tries: int) -> list[np.ndarray]:
    """Centres at rest among the sampled ``rows``, from where few passes over all rows remain.
    Of several ``tries`` for each size the one that fits these rows best is taken."""
    fits = spread_rows(rows, [k for k in ks for _ in range(tries)], seed)
    fits, costs, _ = settled(lambda some: moved(some, nearest_sums(rows, some)), fits, SEED_STEPS, MOVEMENT)
    groups = [range(i, i + tries) for i in range(0, len(fits), tries)]
    return [fits[min(group, key=lambda i: costs[i])] for group in groups]


def moved_centres(
    points: DataFrame, features: Sequence[str], fits: Sequence[np.ndarray]
) -> tuple[list[np.ndarray], list[float]]:
    """:func:`moved` over all ``points``. One pass over the rows serves every set of centres."""
    names = ["n", "squares", *(f"s{i}" for i in range(len(features)))]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = [np.zeros((len(centres), len(names))) for centres in fits]
        for batch in batches:
            for total, more in zip(totals, nearest_sums(batch.to_numpy(dtype=float), fits)):
                total += more
        for i, total in enumerate(totals):
            yield pd.DataFrame(total, columns=names).assign(fit=i, centre=range(len(total)))

    schema = ", ".join(f"{c} double" for c in names) + ", fit int, centre int"
    sums = points.select(*features).mapInPandas(add_up, schema).groupBy("fit", "centre").agg(
        *(F.sum(c).alias(c) for c in names)
    )
    totals = [np.zeros((len(centres), len(names))) for centres in fits]
    # One row per centre reaches the driver.
    for row in sums.collect():
        totals[row["fit"]][row["centre"]] = [row[c] for c in names]
    return moved(fits, totals)


def settled(
    move: Callable[[list[np.ndarray]], tuple[list[np.ndarray], list[float]]],
    fits: Sequence[np.ndarray], steps: int, movement: float,
) -> tuple[list[np.ndarray], list[float], int]:
    """``move`` the centres of all ``fits`` together, each until none of its own moves further
    than ``movement``, ``steps`` times at most. Returns centres, the summed squared distances
    to exactly these centres, and the number of moves."""
    fits, costs = list(fits), [0.0] * len(fits)
    moving = list(range(len(fits)))
    for step in range(steps + 1):
        means, sums = move([fits[i] for i in moving])
        for i, cost in zip(moving, sums):
            costs[i] = cost
        further = {i: new for i, new in zip(moving, means) if np.abs(new - fits[i]).max() > movement}
        if step == steps or not further:
            break
        for i, new in further.items():
            fits[i] = new
        moving = list(further)
    return fits, costs, step


def fit_kmeans(
    df: DataFrame, features: Sequence[str], k: int = 6, seed: int = 739, max_iter: int = 1000, starts: int = 10,
) -> KMeansResult:
    """Euclidean k-means: several random starts move together for a few steps, then the one
    of the lowest cost goes on until its centres stand still. Centres are numbered by
    sorting them, feature by feature.

    The feature columns are persisted for the passes and released afterwards.
    """
    features = list(features)
    points = df.select(*[F.col(f).cast("double").alias(f) for f in features]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        move = partial(moved_centres, points, features)
        fits = spread_rows(seed_rows(points, features, seed), [k] * starts, seed)
        fits, costs, tried = settled(move, fits, SHORT_RUN, MOVEMENT)
        (centres,), _, steps = settled(move, [fits[int(np.argmin(costs))]], max_iter, 1e-12)
    finally:
        points.unpersist()
    return KMeansResult(features, sorted(centres.tolist()), tried + steps)


def elbow(
    df: DataFrame, features: Sequence[str], ks: Sequence[int] = range(2, 20), seed: int = 739, max_iter: int = 1000,
    tries: int = 5,
) -> list[tuple[int, float, list[list[float]]]]:
    """``k``, within-cluster sum of squares and centres for each ``k``.

    All fits move together, until no centre moves further than ``MOVEMENT``. The sums are
    those of the centres returned.
    """
    features = list(features)
    points = df.select(*[F.col(f).cast("double").alias(f) for f in features]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Drawn from df, so that rows alike in the features alone are drawn apart.
        first = rested_starts(seed_rows(df, features, seed), ks, seed, tries)
        fits, costs, _ = settled(partial(moved_centres, points, features), first, max_iter, MOVEMENT)
    finally:
        points.unpersist()
    return [(k, cost, sorted(centres.tolist())) for k, cost, centres in zip(ks, costs, fits)]
