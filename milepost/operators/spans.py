"""Service spans: first and last snapshot of each detector in its district.

The snapshot table is reduced before anything is joined: identical rows are
counted map-side, then each detector's distinct configurations are gathered
per date (a handful per date), and finally per detector.  The first and last
date's configurations come out of the same aggregate with ``min_by`` and
``max_by`` over the per-date lists, so no self-join of the snapshot table is
needed and repeated rows are still accounted for exactly by their counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.snapshots import count_snapshot_rows

# Up to so many districts, a row for each is broadcast.
BROADCAST_DISTRICTS = 100_000


def detector_dates(versions: DataFrame) -> DataFrame:
    """Per detector: first and last date, their configurations, and the row count."""
    return dates_from_counts(count_snapshot_rows(versions))


def dates_from_counts(counted: DataFrame) -> DataFrame:
    """``detector_dates`` from counted snapshot rows ``(id, version, lanes, segment_length, n)``."""
    counted = counted.repartition("id")
    per_date = counted.groupBy("id", "version").agg(
        F.collect_list(F.struct("lanes", "segment_length", "n")).alias("configs"),
        F.sum("n").alias("rows"))
    return per_date.groupBy("id").agg(
        F.min("version").alias("deployed"),
        F.max("version").alias("latest"),
        F.min_by("configs", "version").alias("deployed_configs"),
        F.max_by("configs", "version").alias("latest_configs"),
        F.sum("rows").alias("rows"))


def service_spans(versions: DataFrame, districts: DataFrame) -> DataFrame:
    """Spans per (id, district) of snapshots joined to their district (inner, by id).

    Columns: id, district, deployed, latest, snapshots, deployed_configs, latest_configs.
    """
    return spans_from_dates(detector_dates(versions), districts)


def join_version_district(dates: DataFrame, districts: DataFrame) -> DataFrame:
    """Tie per-detector snapshot dates to the detector's district straight by id (inner).

    The district table is reduced to distinct rows with a count ``dn`` first.
    """
    dist = (districts.groupBy("vds_id", "district_id").agg(F.count(F.lit(1)).alias("dn"))
            .withColumnRenamed("vds_id", "id").withColumnRenamed("district_id", "district"))
    return dates.join(dist, "id")


def spans_from_dates(dates: DataFrame, districts: DataFrame) -> DataFrame:
    """Attach districts to per-detector dates (see ``service_spans``)."""
    return join_version_district(dates, districts).select(
        "id", "district", "deployed", "latest",
        (F.col("rows") * F.col("dn")).alias("snapshots"),
        "deployed_configs", "latest_configs")


def district_latest(spans: DataFrame) -> DataFrame:
    """Newest snapshot date of each district that has spans."""
    return spans.groupBy("district").agg(F.max("latest").alias("version"))


def district_latest_of(versions: DataFrame, districts: DataFrame) -> DataFrame:
    """Newest snapshot date per district, straight from the snapshots.

    Reads two columns and combines each detector's newest date map-side, so
    it costs a fraction of the span aggregation it would otherwise repeat.
    """
    per_id = versions.groupBy("id").agg(F.max("version").alias("latest"))
    dist = districts.select(F.col("vds_id").alias("id"), F.col("district_id").alias("district")).distinct()
    return district_latest(per_id.join(dist, "id"))


def with_district_latest(spans: DataFrame, latest: DataFrame, districts: DataFrame) -> DataFrame:
    """Spans with ``latest_update``, their district's newest date.

    ``latest`` is the per-district table (from ``district_latest_of``).  There are
    few districts and some hold much of all detectors, so it is broadcast rather
    than have the spans shuffled by district; ``districts``, the table it stems from,
    tells whether it is small enough.
    """
    latest = latest.withColumnRenamed("version", "latest_update")
    few = districts.select("district_id").distinct().limit(BROADCAST_DISTRICTS + 1).count() <= BROADCAST_DISTRICTS
    return spans.join(F.broadcast(latest) if few else latest, "district")


def first_last_rows(spans: DataFrame, legacy_latest_lanes: bool = False) -> DataFrame:
    """One row per combination of a snapshot row at the first and one at the last date.

    ``legacy_latest_lanes`` reproduces the old published result, where the
    latest lanes were read from the first snapshot.
    """
    pairs = (spans
             .withColumn("d", F.explode("deployed_configs"))
             .withColumn("l", F.explode("latest_configs"))
             .withColumn("copies", F.col("d")["n"] * F.col("l")["n"]))
    latest_lanes = F.col("d")["lanes"] if legacy_latest_lanes else F.col("l")["lanes"]
    return pairs.select(
        "*",
        F.col("d")["lanes"].alias("deployed_lanes"),
        F.col("d")["segment_length"].alias("deployed_length"),
        latest_lanes.alias("latest_lanes"),
        F.col("l")["segment_length"].alias("latest_length"),
    ).drop("d", "l", "deployed_configs", "latest_configs")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat every row ``count_col`` times (the count is dropped)."""
    return (df.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col(count_col).cast("int"))))
            .drop("_copy", count_col))
