"""Collapsing dated snapshots.

A detector is listed once per metadata release, so the snapshot table is the
large side of every job.  It is reduced before anything else:

1. ``count_snapshot_rows`` counts identical ``(id, version, lanes,
   segment_length)`` rows.  The partial aggregate runs map-side, so repeated
   loads and a detector that holds a huge share of the rows shrink to one row
   per distinct date and configuration before any shuffle.  A large table is dealt
   out by row first: a task that reads compressed files has too many rows to count
   in memory (see ``snapshot_tasks``).
2. ``collapse_snapshots`` gathers those counted dates per detector, year and
   configuration.  A group holds at most one entry per day of its year, so no
   task ever collects an unbounded list; repeats are only expanded at the end
   with ``array_repeat``.

Grouping is by value, not by run: lanes 2, 3, 2 inside one year give two
groups, and null attributes group together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.columns import sort_versions

CONFIG_COLUMNS = ("lanes", "segment_length")

# Snapshot rows that one task groups in memory.
TASK_ROWS = 400_000


def snapshot_tasks(versions: DataFrame) -> int | None:
    """Number of tasks that a large snapshot table is dealt out to; None if it needs no more than there are cores.

    Snapshots take a few bytes each in files and shuffles, but about a hundred while they are
    grouped.  So tasks of a fixed size in bytes would run out of memory and spill.
    """
    spark, needed = versions.sparkSession, -(-versions.count() // TASK_ROWS)
    if needed <= spark.sparkContext.defaultParallelism:
        return None
    return max(needed, int(spark.conf.get("spark.sql.shuffle.partitions")))


def dealt_out(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Rows partitioned by ``keys``, into ``tasks`` partitions if given."""
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def count_snapshot_rows(versions: DataFrame, key: str = "id", version: str = "version",
                        attributes=CONFIG_COLUMNS, tasks: int | None = None) -> DataFrame:
    """Distinct snapshot rows with their multiplicity ``n``."""
    columns = (key, version, *attributes)
    rows = dealt_out(versions.select(*columns), tasks, *columns) if tasks else versions
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))


def collapse_snapshots(counted: DataFrame, key: str = "id", version: str = "version",
                       attributes=CONFIG_COLUMNS, tasks: int | None = None) -> DataFrame:
    """One row per (key, year, attributes) with ``dates`` = sorted [(version, n)].

    The input is first hash-partitioned on the detector key alone; that
    partitioning satisfies this aggregate and every later join or grouping by
    detector, so the history plan shuffles the reduced rows only once.
    """
    return (dealt_out(counted, tasks, key)
            .withColumn("year", F.year(version))
            .groupBy(key, "year", *attributes)
            .agg(sort_versions(F.collect_list(F.struct(F.col(version).alias("version"),
                                                       F.col("n").alias("n")))).alias("dates")))


def expand_dates(dates: Column, multiplier: Column | None = None) -> Column:
    """Sorted date list with each date repeated ``n * multiplier`` times."""
    if multiplier is None:
        return F.flatten(F.transform(dates, lambda d: F.array_repeat(d["version"], d["n"].cast("int"))))
    return F.flatten(F.transform(
        dates, lambda d: F.array_repeat(d["version"], (d["n"] * multiplier).cast("int"))))


def collapse_versions(versions: DataFrame) -> DataFrame:
    """Snapshots collapsed to one row per detector, year and distinct configuration.

    ``versions`` lists the dates of the group's rows ascending (repeats kept);
    ``snapshots`` is its length, so the column sums to the table's row count.
    """
    tasks = snapshot_tasks(versions)
    grouped = collapse_snapshots(count_snapshot_rows(versions, tasks=tasks), tasks=tasks)
    return grouped.select(
        "id",
        "year",
        "lanes",
        "segment_length",
        expand_dates(F.col("dates")).alias("versions"),
        F.col("dates")[0]["version"].alias("first_version"),
        F.element_at("dates", -1)["version"].alias("last_version"),
        F.aggregate("dates", F.lit(0).cast("bigint"), lambda acc, d: acc + d["n"]).alias("snapshots"),
    )
