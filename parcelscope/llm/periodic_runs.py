"""Periodic runs in texts: stretches of words that repeat the same few words over and over.

A dictionary of basic factors names every stretch of 1, 2, 4, 8, … words, equal stretches
alike; the name of a stretch is the pair of names of its halves. Where a text has a period
of p words, the stretches of the next power of two from p on come back every p words: their
distances to the next equal stretch form an arithmetic progression. A row of neighbouring
stretches with that same distance is one run, whose ends follow from the first and the last
of them. Each run shows at one length only, so none is found twice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run has at least this many words and repetitions of its period. The progressions show
# every run of three repetitions or more.
SHORTEST = 6
REPETITIONS = 4
# Texts are examined together up to about this many words.
WORDS_AT_ONCE = 500_000


def find_runs(codes: np.ndarray, shortest: int = SHORTEST, repetitions: int = REPETITIONS) -> np.ndarray:
    """``start, length, period`` of every maximal run in a sequence of word codes, in rows
    sorted by start, then period. The period is the smallest one of the run."""
    n = len(codes)
    at, names, length = np.arange(n), np.asarray(codes, dtype=np.int64), 1
    found = []
    while len(at):
        order = np.argsort(names, kind="stable")
        names, at = names[order], at[order]
        again = names[1:] == names[:-1]
        period = at[1:] - at[:-1]
        near = again & (period <= length) & (period > length // 2)
        if near.any():
            found.append(_stretches(at[:-1][near], period[near], length))
        # Only stretches that occur again can be halves of longer ones that do.
        repeated = np.r_[again, False] | np.r_[False, again]
        name = np.full(n, -1, dtype=np.int64)
        name[at[repeated]] = np.cumsum(np.r_[True, ~again])[repeated]
        at = np.flatnonzero(name[: max(n - length, 0)] >= 0)
        at = at[name[at + length] >= 0]
        names = name[at] * (n + 1) + name[at + length]
        length *= 2
    if not found:
        return np.empty((0, 3), dtype=np.int64)
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(shortest, repetitions * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _stretches(starts: np.ndarray, periods: np.ndarray, length: int) -> np.ndarray:
    """Runs from the factors of one length that come back after ``periods`` words."""
    order = np.argsort(starts)
    starts, periods = starts[order], periods[order]
    new = np.r_[True, (np.diff(starts) != 1) | (np.diff(periods) != 0)]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(starts)] - 1
    return np.stack([starts[first], starts[last] - starts[first] + length + periods[first], periods[first]], axis=1)


def _examined(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, str]]:
    """The runs of each text, and the text without repetitions. The texts are laid end to
    end, with a code of its own after each, so that no stretch crosses from one to the next."""
    words = [(text or "").encode("utf-8", "replace").split() for text in texts]
    code: dict[bytes, int] = defaultdict(count(len(texts)).__next__)
    codes = np.concatenate([np.array([*map(code.__getitem__, w), i], dtype=np.int64) for i, w in enumerate(words)])
    first = np.cumsum([0, *(len(w) + 1 for w in words)])
    runs = find_runs(codes)
    bounds = np.searchsorted(runs[:, 0], first)
    for i, found in enumerate(words):
        own = runs[bounds[i] : bounds[i + 1]] - [first[i], 0, 0]
        if len(own):
            change = np.zeros(len(found) + 1, dtype=np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            found = [found[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        yield own, b" ".join(found).decode("utf-8")


def periodic_runs(docs: DataFrame, key: str, text: Column) -> DataFrame:
    """``key, runs, collapsed`` for every row of ``docs``.

    ``runs`` lists each run as ``start, length, period`` in words, by start, then period.
    ``collapsed`` is the text's words joined by one space, without those that repeat a run's
    first period. Words are separated by ASCII white space. Null, empty and wordless texts
    have no runs and an empty ``collapsed``; every row is examined on its own, repeated or not.
    """
    def examine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["text"].map(lambda t: len(t or "") // 6 + 1)
            for _, part in batch.groupby(size.cumsum() // WORDS_AT_ONCE):
                runs, collapsed = zip(*_examined(list(part["text"])))
                yield pd.DataFrame({
                    "key": part["key"],
                    "runs": [[dict(zip(("start", "length", "period"), r)) for r in own.tolist()] for own in runs],
                    "collapsed": collapsed,
                })

    # As a string, a null key does not turn the others into floating-point numbers.
    found = docs.select(F.col(key).cast("string").alias("key"), text.alias("text")).mapInPandas(
        examine, "key string, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )
    return found.select(F.col("key").cast(docs.schema[key].dataType).alias(key), "runs", "collapsed")
