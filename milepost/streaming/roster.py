"""The active roster, kept current while snapshot rows arrive.

After each micro-batch the service dates (first and last snapshot with their
configurations) of every detector whose counts changed are rebuilt from its
current counts and logged under the batch id.  The roster is derived from
the newest dates of every detector: a new district release moves the
district's newest date, so detectors it no longer lists leave the roster,
and a back-filled row of any date amends the dates it belongs to.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from milepost.operators.spans import dates_from_counts, spans_from_dates
from milepost.plans.roster import roster_from_spans
from milepost.session import work_dir
from milepost.sources.tables import MetadataTables, load_tables
from milepost.streaming.snapshots import (
    BATCH,
    DEFAULT_COMPACT_EVERY,
    counts_of_changed,
    latest_per_key,
    read_log,
    run_counts_stream,
    table_stream_path,
    write_batch,
)

DATES_SCHEMA = ("id bigint, deployed date, latest date, "
                "deployed_configs array<struct<lanes:int,segment_length:decimal(9,3),n:bigint>>, "
                "latest_configs array<struct<lanes:int,segment_length:decimal(9,3),n:bigint>>, rows bigint")


def newest_dates(log: DataFrame) -> DataFrame:
    return latest_per_key(log, ["id"])


def current_roster(spark: SparkSession, tables: MetadataTables, root: str, view: str) -> DataFrame:
    dates = newest_dates(read_log(spark, os.path.join(root, "dates"), DATES_SCHEMA)).drop(BATCH)
    roster = roster_from_spans(tables, spans_from_dates(dates, tables.vds_district))
    roster.createOrReplaceTempView(view)
    return spark.table(view)


def streaming_active_roster(spark: SparkSession, tables_dir: str, state_root: str | None = None,
                            source: str | None = None, max_files_per_trigger: int | None = None,
                            view: str = "streaming_active_roster",
                            compact_every: int = DEFAULT_COMPACT_EVERY) -> DataFrame:
    """Active roster maintained from the snapshot table read as a stream, published as a view."""
    tables = load_tables(spark, tables_dir)
    root = state_root or work_dir(spark, "streaming_active_roster")

    def handler(changed: DataFrame, batch_id: int) -> None:
        counts = counts_of_changed(spark, os.path.join(root, "counts"), changed)
        write_batch(dates_from_counts(counts), os.path.join(root, "dates"), batch_id)

    run_counts_stream(spark, source or table_stream_path(tables_dir), root, handler, max_files_per_trigger,
                      compactions=[(os.path.join(root, "dates"), newest_dates, DATES_SCHEMA)],
                      compact_every=compact_every)
    return current_roster(spark, tables, root, view)
