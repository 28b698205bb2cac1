"""Yearly history kept current while snapshot rows arrive.

After each micro-batch the history of every detector whose snapshot counts
changed is rebuilt from its current counts and written to the history log
under the batch id; a detector's current records are those of the newest
batch that touched it (an upsert by detector).  Before any snapshot arrives
every detector has its no-snapshot record (null year, no dates), logged as
batch -1.  When the whole table has arrived the current history equals the
batch job's result, however the rows were split into micro-batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.plans.history import HISTORY_COLUMNS, history_from_counts
from milepost.session import work_dir
from milepost.sinks.snapshots import publish
from milepost.sources.tables import MetadataTables, load_tables
from milepost.streaming.snapshots import (
    BATCH,
    DEFAULT_COMPACT_EVERY,
    counts_of_changed,
    latest_per_key,
    read_log,
    run_counts_stream,
    committed,
    table_stream_path,
    write_batch,
)

BASE_BATCH = -1


def write_base(spark: SparkSession, tables: MetadataTables, history_log: str) -> None:
    """Log the no-snapshot record of every detector as batch -1 (once)."""
    if committed(spark, os.path.join(history_log, f"{BATCH}={BASE_BATCH}")):
        return
    nothing = (tables.vds_versioned.limit(0)
               .groupBy("id", "version", "lanes", "segment_length").agg(F.count(F.lit(1)).alias("n")))
    write_batch(history_from_counts(tables, nothing, "left"), history_log, BASE_BATCH)


def refresh_history(spark: SparkSession, tables: MetadataTables, root: str, changed: DataFrame,
                    batch_id: int) -> None:
    """Rebuild and log the history of the detectors whose counts changed in this batch."""
    ids = changed.select("id").distinct()
    counts = counts_of_changed(spark, os.path.join(root, "counts"), changed)
    scoped = tables.replace(vds_id_all=tables.vds_id_all.join(ids, "id", "left_semi"))
    write_batch(history_from_counts(scoped, counts, "inner"), os.path.join(root, "history"), batch_id)


def newest_history(log: DataFrame) -> DataFrame:
    return latest_per_key(log, ["id"])


def current_history(spark: SparkSession, root: str) -> DataFrame:
    """The maintained history: each detector's records from its newest batch."""
    return newest_history(read_log(spark, os.path.join(root, "history"))).select(*HISTORY_COLUMNS)


def maintain_history(spark: SparkSession, tables: MetadataTables, source: str, root: str,
                     max_files_per_trigger: int | None = None,
                     compact_every: int = DEFAULT_COMPACT_EVERY) -> DataFrame:
    """Process every available snapshot file into the history kept under ``root``."""
    history_log = os.path.join(root, "history")
    write_base(spark, tables, history_log)
    run_counts_stream(spark, source, root,
                      lambda changed, batch_id: refresh_history(spark, tables, root, changed, batch_id),
                      max_files_per_trigger,
                      compactions=[(history_log, newest_history, None)],
                      compact_every=compact_every)
    return current_history(spark, root)


def compact_history(spark: SparkSession, root: str) -> str:
    """Write the current history as a year-partitioned snapshot table and make it current."""
    return publish(spark, current_history(spark, root), os.path.join(root, "table"), partition_by=["year"])


def streaming_yearly_history(spark: SparkSession, tables_dir: str, state_root: str | None = None,
                             source: str | None = None, max_files_per_trigger: int | None = None,
                             compact_every: int = DEFAULT_COMPACT_EVERY) -> DataFrame:
    """Yearly history maintained from the snapshot table read as a stream.

    ``source`` is a folder (or glob) where snapshot files land; by default
    the snapshot table of ``tables_dir``.  Reusing ``state_root`` resumes
    from the last processed file.
    """
    tables = load_tables(spark, tables_dir)
    root = state_root or work_dir(spark, "streaming_yearly_history")
    return maintain_history(spark, tables, source or table_stream_path(tables_dir), root, max_files_per_trigger,
                            compact_every)
