"""Streaming jobs: rows land in several files, the query stops and resumes,
and the final state equals the batch result."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from milepost.plans import roster
from milepost.plans.history import build_history
from milepost.sources.tables import load_tables
from milepost.streaming import district, history, roster as streaming_roster
from tests.helpers import rows_of

PARTS = 3


@pytest.fixture()
def landing(spark, odd_dir, tmp_path):
    """Snapshot rows cut into files in table order; a function lands the next one."""
    rows = (spark.read.parquet(f"{odd_dir}/vds_versioned.parquet")
            .withColumn("_pos", F.monotonically_increasing_id()))
    total = rows.count()
    folder = str(tmp_path / "landing")
    os.makedirs(folder)
    cuts = [total * i // PARTS for i in range(PARTS + 1)]
    ordered = rows.withColumn("_rank", F.row_number().over(Window.orderBy("_pos")) - 1).cache()
    state = {"next": 0}

    def land_next():
        i = state["next"]
        part = ordered.filter((F.col("_rank") >= cuts[i]) & (F.col("_rank") < cuts[i + 1])).drop("_pos", "_rank")
        part.coalesce(1).write.parquet(f"{folder}/part-{i}")
        for name in os.listdir(f"{folder}/part-{i}"):
            if name.endswith(".parquet"):
                os.rename(f"{folder}/part-{i}/{name}", f"{folder}/{i:03d}-{name}")
        state["next"] += 1

    return folder, land_next


def _run_in_steps(job, landing, **kwargs):
    folder, land_next = landing
    result = None
    for _ in range(PARTS):
        land_next()
        result = job(source=folder + "/*.parquet", max_files_per_trigger=1, **kwargs)
    return result


def test_streaming_history_equals_batch(spark, odd_dir, landing, scratch):
    got = _run_in_steps(lambda **kw: history.streaming_yearly_history(spark, odd_dir, **kw),
                        landing, state_root=scratch + "/h")
    assert rows_of(got) == rows_of(build_history(load_tables(spark, odd_dir)))


def test_streaming_district_latest_equals_batch(spark, odd_dir, landing, scratch):
    got = _run_in_steps(lambda **kw: district.streaming_district_latest(spark, odd_dir, **kw),
                        landing, state_root=scratch + "/d")
    assert rows_of(got) == rows_of(roster.district_latest(spark, odd_dir))


def test_district_state_holds_one_row_per_district(spark, odd_dir, scratch):
    rows = district.streaming_district_latest(spark, odd_dir, state_root=scratch).count()
    state = spark.read.format("statestore").load(scratch + "/checkpoint")
    assert 0 < state.count() == rows


def test_streaming_roster_equals_batch(spark, odd_dir, landing, scratch):
    got = _run_in_steps(lambda **kw: streaming_roster.streaming_active_roster(spark, odd_dir, **kw),
                        landing, state_root=scratch + "/r")
    assert rows_of(got) == rows_of(roster.active_roster(spark, odd_dir))


def test_rerun_without_new_files_changes_nothing(spark, tiny_dir, scratch):
    first = rows_of(history.streaming_yearly_history(spark, tiny_dir, state_root=scratch + "/x"))
    again = rows_of(history.streaming_yearly_history(spark, tiny_dir, state_root=scratch + "/x"))
    assert first == again


def test_compacted_logs_give_the_same_history(spark, odd_dir, landing, scratch):
    got = _run_in_steps(lambda **kw: history.streaming_yearly_history(spark, odd_dir, compact_every=2, **kw),
                        landing, state_root=scratch + "/c")
    assert os.path.isdir(scratch + "/c/counts_base") and os.path.isdir(scratch + "/c/history_base")
    assert rows_of(got) == rows_of(build_history(load_tables(spark, odd_dir)))
