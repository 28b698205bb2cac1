"""Each district's newest snapshot date, kept current while snapshot rows arrive.

The stream is joined to the detectors' districts, and its state is one date per
district: the newest so far.  A late row with an old date never lowers it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.session import work_dir
from milepost.sources.tables import read_table
from milepost.streaming.snapshots import (
    BATCH,
    DEFAULT_COMPACT_EVERY,
    read_log,
    run_stream,
    snapshot_stream,
    table_stream_path,
    write_batch,
)


LOG_SCHEMA = "district int, version date"


def newest_dates(log: DataFrame) -> DataFrame:
    return log.groupBy("district").agg(F.max("version").alias("version"), F.max(BATCH).alias(BATCH))


def current_district_latest(spark: SparkSession, root: str) -> DataFrame:
    return newest_dates(read_log(spark, os.path.join(root, "district_latest"), LOG_SCHEMA)).drop(BATCH)


def streaming_district_latest(spark: SparkSession, tables_dir: str, state_root: str | None = None,
                              source: str | None = None, max_files_per_trigger: int | None = None,
                              compact_every: int = DEFAULT_COMPACT_EVERY) -> DataFrame:
    """Newest snapshot date per district, from the snapshot table read as a stream."""
    districts = read_table(spark, tables_dir, "vds_district").select(
        F.col("vds_id").alias("id"), F.col("district_id").alias("district"))
    root = state_root or work_dir(spark, "streaming_district_latest")
    log_root = os.path.join(root, "district_latest")
    snapshots = snapshot_stream(spark, source or table_stream_path(tables_dir), max_files_per_trigger)
    newest = (snapshots.select("id", "version").join(districts, "id")
              .groupBy("district").agg(F.max("version").alias("version")))
    run_stream(newest, root, lambda changed, batch_id: write_batch(changed, log_root, batch_id),
               [(log_root, newest_dates, LOG_SCHEMA)], compact_every)
    return current_district_latest(spark, root)
