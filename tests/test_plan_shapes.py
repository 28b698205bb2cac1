"""What the jobs sort, shuffle, parse and keep, read from their plans and folders."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from milepost.operators import snapshots
from milepost.plans.archive import overwritten_values
from milepost.plans.history import build_history
from milepost.plans.quality import repeated_snapshots
from milepost.sources.store import classify_documents, valid_documents
from milepost.sources.tables import load_tables, read_store
from milepost.streaming import history


def _plan(df, kind: str = "optimizedPlan") -> list[str]:
    return getattr(df._jdf.queryExecution(), kind)().toString().splitlines()


def test_a_filter_on_the_status_does_not_parse_again(spark, tiny_dir):
    lines = _plan(valid_documents(classify_documents(read_store(spark, tiny_dir))))
    assert sum("from_json" in line for line in lines) == 1


def test_a_stream_of_snapshots_keeps_no_counts_in_memory(spark, tiny_dir, scratch):
    history.streaming_yearly_history(spark, tiny_dir, state_root=scratch)
    assert os.path.isdir(scratch + "/checkpoint/commits") and not os.path.isdir(scratch + "/checkpoint/state")


def test_a_large_snapshot_table_is_dealt_out_before_it_is_counted(spark, odd_dir, monkeypatch):
    versions = load_tables(spark, odd_dir).vds_versioned
    expected = sorted(map(str, repeated_snapshots(versions).collect()))
    monkeypatch.setattr(snapshots, "TASK_ROWS", versions.count() // 20)
    large = repeated_snapshots(versions)
    lines = _plan(large)
    assert any("RepartitionByExpression" in line for line in lines[max(i for i, line in enumerate(lines) if "Aggregate" in line):])
    assert sorted(map(str, large.collect())) == expected


def test_records_are_grouped_before_their_fields_are_compared(spark, tiny_dir):
    history = build_history(load_tables(spark, tiny_dir)).withColumn("doc_id", F.col("id").cast("string"))
    lines = _plan(overwritten_values(history, history))
    grouped = next(i for i, line in enumerate(lines) if "Aggregate" in line)
    assert any("Generate" in line for line in lines[:grouped])
    assert not any("Generate" in line for line in lines[grouped:])
