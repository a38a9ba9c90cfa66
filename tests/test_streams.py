"""Streams over a table stored as a folder of part files give the batch results."""

from __future__ import annotations

import datetime
import os
import random

from parcelscope.plans import jobs
from parcelscope.sources import tables as T
from parcelscope.streaming import latest, latest_table, monthly


def test_streams_read_folder_tables(spark, sf0001, tmp_path):
    for name in ("predictions_2017", "properties_2017"):
        table = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        table.repartition(4).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = latest.stream_latest_transactions(spark, str(tmp_path))
    expected = jobs.latest_transaction_per_parcel(spark, sf0001).select(got.columns)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    months = monthly.stream_monthly_error_by_county(spark, str(tmp_path)).collect()
    whole = monthly.stream_monthly_error_by_county(spark, sf0001).collect()
    assert sorted((r["county"], r["month"], r["n"]) for r in months) == sorted((r["county"], r["month"], r["n"]) for r in whole)
    assert months


def made_up_records(seed: int, n: int) -> list[tuple]:
    """Sales of 30 parcels in any order of dates, some without parcel or date."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        day = datetime.date(2017, 1, 1) + datetime.timedelta(days=rng.randrange(12))
        rows.append((seed * 1000 + i, rng.choice([None, *range(30)]), i / 7, day if rng.random() > 0.05 else None))
    return rows


def latest_of(rows: list[tuple]) -> set[tuple]:
    rows = {r for r in rows if r[1] is not None and r[3] is not None}
    last = {}
    for _, parcel, _, day in rows:
        last[parcel] = max(day, last.get(parcel, day))
    return {(i, parcel, day, error) for i, parcel, error, day in rows if day == last[parcel]}


SCHEMA = "id long, parcelid long, logerror double, transactiondate date"


def test_late_records_and_a_restart_with_new_files(spark, tmp_path):
    source, table, given = str(tmp_path / "in"), str(tmp_path / "table"), []
    for part in range(4):
        rows = made_up_records(part, 60) + random.Random(part).sample(given, min(len(given), 20))
        given += rows
        spark.createDataFrame(rows, SCHEMA).select(*T.PREDICTIONS_SCHEMA.names).coalesce(1).write.mode("append").parquet(source)
        got = latest.run_latest_stream(spark, source, table, glob="part-*", max_files_per_trigger=1)
        assert set(map(tuple, got.collect())) == latest_of(given) and got.count() == len(latest_of(given))


def test_a_batch_rewrites_only_its_buckets_and_counts_once(spark, tmp_path):
    table, first = str(tmp_path / "table"), made_up_records(1, 200)
    assert latest_table.read_latest(spark, table).count() == 0
    latest_table.merge_batch(spark.createDataFrame(first, SCHEMA), table, 0)
    before = latest_table._folders(spark, latest_table._versions(spark, table)[0])
    late, newer = (9001, 3, 0.5, datetime.date(2016, 1, 1)), (9002, 3, 0.5, datetime.date(2018, 1, 1))
    for _ in range(2):
        latest_table.merge_batch(spark.createDataFrame([late, newer], SCHEMA), table, 1)
    after = latest_table._folders(spark, latest_table._versions(spark, table)[1])
    assert sum(before.get(b) != folder for b, folder in after.items()) == 1 and len(before) > 10
    assert set(map(tuple, latest_table.read_latest(spark, table).collect())) == latest_of([*first, late, newer])
    latest_table.merge_batch(spark.createDataFrame([(1, None, 0.1, None)], SCHEMA), table)
    assert set(map(tuple, latest_table.read_latest(spark, table).collect())) == latest_of([*first, late, newer])
