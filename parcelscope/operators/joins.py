"""Joins: each key's latest records, fact-to-entity joins and code lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_copies(df: DataFrame, record_id: str, colocate: Sequence[str] = ()) -> DataFrame:
    """One row per ``record_id`` where re-delivered copies repeat the whole row.

    Because copies are identical, deduplicating on ``colocate + [record_id]`` is the same
    as deduplicating on the id; passing columns the frame is already partitioned by
    (such as the key of a preceding window) lets the aggregate reuse that partitioning
    instead of shuffling again.
    """
    return df.dropDuplicates([*colocate, record_id])


def group_max(df: DataFrame, key: str, value: str, name: str | None = None) -> DataFrame:
    """Greatest non-null ``value`` per non-null ``key`` (one row per key).

    A plain aggregate: partial maxima are taken before the shuffle, so a key holding a
    large share of rows costs no more than any other.
    """
    return (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.max(value).alias(name or f"max_{value}"))
    )


def latest_per_key(
    df: DataFrame,
    key: str,
    order_col: str,
    record_id: str | None = None,
) -> DataFrame:
    """All rows at each key's latest ``order_col`` value; ties are kept.

    Rows with a null key or order value never match. No step gathers a key's rows in
    one task, even for a key holding a third of all rows:

    1. With ``record_id``, identical re-deliveries collapse in an aggregate keyed by
       ``(key, order_col, record_id)`` (partial per partition; the id spreads a hot key).
    2. Each key's latest value is a plain ``max`` aggregate: partial maxima are taken
       before the shuffle, so one row per key and input partition crosses the network.
    3. An equi-join on ``(key, order_col)`` with that one-row-per-key table keeps the
       rows at the latest value. Both join inputs are shuffles (or the small side is
       broadcast when its measured size allows), so adaptive execution can split the
       partition of a key whose latest rows fill it. An inner join is used rather than
       a semi join, which the optimizer would move below the collapsing aggregate.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(order_col).isNotNull())
    if record_id is not None:
        rows = dedupe_copies(rows, record_id, colocate=[key, order_col])
    latest = rows.groupBy(key).agg(F.max(order_col).alias("_latest")).withColumnRenamed(key, "_latest_key")
    cond = (rows[key] == latest["_latest_key"]) & (rows[order_col] == latest["_latest"])
    return rows.join(latest, on=cond, how="inner").select(*[rows[c] for c in rows.columns])


def entity_join(facts: DataFrame, entities: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join facts to entity attributes on ``key`` (inner by default).

    Null keys never match. Adaptive execution picks broadcast or sort-merge from runtime
    sizes and splits a skewed key's partition when one entity draws many facts.
    """
    return facts.join(entities, on=key, how=how)


def lookup_enrich(df: DataFrame, lookups: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Left-join each ``(lookup, key, description)`` and add its description column.

    Unknown and null codes keep their rows with a null description. No broadcast hint
    is given: the planner broadcasts a lookup only when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold``, and falls back to a shuffle join otherwise.
    """
    out = df
    for lookup, key, desc in lookups:
        out = out.join(lookup.select(key, desc), on=key, how="left")
    return out
