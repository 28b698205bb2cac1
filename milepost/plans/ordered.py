"""The yearly history and the roster as ordered tables.

Both are written in order of the detector id, the history then by year.  Row groups
keep the least and greatest id of their rows, so a reader of a few detectors skips the
others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.operators.ordering import order_rows, write_ordered
from milepost.plans.history import build_history
from milepost.plans.roster import active_roster
from milepost.session import work_dir
from milepost.sinks.snapshots import new_snapshot_path, write_pointer
from milepost.sources.tables import load_tables


def publish_ordered(spark: SparkSession, df: DataFrame, root: str, *keys: str) -> DataFrame:
    """Write ``df`` as an ordered table under ``root``, make it current and return its rows in order."""
    folder = new_snapshot_path(root)
    df.write.mode("errorifexists").parquet(f"{folder}/rows")
    write_ordered(spark.read.parquet(f"{folder}/rows"), f"{folder}/ordered", *keys)
    write_pointer(spark, root, f"{folder}/ordered")
    return order_rows(spark.read.parquet(f"{folder}/ordered"), *keys)


def ordered_history(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """The whole yearly history in order of detector and year; detectors without snapshots have no year."""
    root = table_root or work_dir(spark, "ordered_history")
    return publish_ordered(spark, build_history(load_tables(spark, tables_dir)), root, "id", "year")


def ordered_roster(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """The active roster in order of the detector id."""
    root = table_root or work_dir(spark, "ordered_roster")
    return publish_ordered(spark, active_roster(spark, tables_dir), root, "id")
