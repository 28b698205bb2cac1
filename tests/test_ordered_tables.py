"""Ordered tables, lookups by document id and balanced slices, with the row groups that reads skip."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from milepost.operators import ordering
from milepost.plans import history, ordered
from milepost.sources.jdbc import bounds_query
from milepost.sources.slices import balanced_slices, land_slices, slice_bounds, slice_predicates
from milepost.sources.tables import load_tables
from tests.helpers import assert_same_rows, d, rows_of


def rows_scanned(df) -> int:
    """Rows that the file scans of ``df`` hand on, after skipping row groups."""
    df._jdf.collectToPython()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_ordered_history_keeps_the_rows_in_order(spark, odd_dir, scratch):
    got = ordered.ordered_history(spark, odd_dir, table_root=scratch)
    keys = [(r["id"], r["year"] is None, r["year"] or 0) for r in got.select("id", "year").collect()]
    assert keys == sorted(keys) and any(key[1] for key in keys)
    assert_same_rows(rows_of(got), rows_of(history.build_history(load_tables(spark, odd_dir))))


def test_files_do_not_overlap_and_reads_skip_row_groups(spark, scratch, monkeypatch):
    monkeypatch.setattr(ordering, "ORDERED_OPTIONS", {"parquet.block.size": "20000"})
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would merge such small partitions
    try:
        rows = spark.range(40_000).select((F.col("id") * 7919 % 4001).alias("id"), F.col("id").alias("year"))
        ordering.write_ordered(rows, scratch + "/t", "id", "year")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    files = [pq.read_table(path.removeprefix("file://"))["id"].to_pylist() for path in spark.read.parquet(scratch + "/t").inputFiles()]
    spans = sorted((min(ids), max(ids)) for ids in files if ids)
    assert len(spans) > 2 and all(before[1] < after[0] for before, after in zip(spans, spans[1:]))
    assert all(ids == sorted(ids) for ids in files)
    assert 0 < rows_scanned(spark.read.parquet(scratch + "/t").filter("id = 2000")) < 10_000


@pytest.mark.parametrize("slices", [1, 2, 16])
def test_slices_of_skewed_ids_are_similar(spark, made_tables, slices):
    rng = random.Random(slices)
    # Ids cluster in a few places, and one has many rows.
    ids = [int(rng.choice([10**5, 4 * 10**5, 7 * 10**8]) + rng.expovariate(1 / 300)) for _ in range(6000)] + [400_100] * 900
    folder = made_tables(vds_versioned=[(i, d("2014-01-01"), 1, None) for i in ids])
    got = sorted(balanced_slices(spark, folder, slices).collect())
    most = 1.25 * len(ids) / slices + max(Counter(ids).values())
    assert [r["slice"] for r in got] == list(range(len(got))) and 1 <= len(got) <= slices
    assert all(r["rows"] == sum(r["first_id"] <= i <= r["last_id"] for i in ids) <= most for r in got)
    assert sum(r["rows"] for r in got) == len(ids)


def test_slices_cover_null_keys_and_empty_tables(spark, made_tables, scratch):
    table = spark.createDataFrame([(None,), (1,), (1,), (2,), (3,), (None,)], "id long")
    landed = land_slices(table, slice_predicates("id", slice_bounds(table, "id", 3)), scratch + "/landed")
    assert sorted(str(r["id"]) for r in landed.collect()) == ["1", "1", "2", "3", "None", "None"]
    assert balanced_slices(spark, made_tables()).count() == 0
    assert "percentile_disc(ARRAY[0.25, 0.5, 0.75])" in bounds_query("vds_versioned", 4)
