"""Yearly version history of every detector.

For each detector, year and distinct configuration (lanes, segment length,
freeway, direction, type, district) the history holds one record with the
list of snapshot dates that configuration was seen on.  It is the source of
the per-detector documents and of the history table.

Plan: collapse the snapshot table first (see ``operators.snapshots``), build
the detector side with its lookups (see ``operators.lookups``), then join the
two on the detector id.  Both inputs arrive hash-partitioned on ``id``, so
the join adds no shuffle, and the result stays partitioned by detector for
the document jobs that group by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.columns import format_versions, point_geojson
from milepost.operators.lookups import detector_attributes, join_complete_only
from milepost.operators.scope import Scope, filter_scope
from milepost.operators.snapshots import collapse_snapshots, count_snapshot_rows, expand_dates, snapshot_tasks
from milepost.session import work_dir
from milepost.sources.tables import MetadataTables, load_tables

# Output columns of a history record, in order.
HISTORY_COLUMNS = (
    "id", "name", "cal_pm", "abs_pm", "latitude_4269", "longitude_4269", "lanes",
    "segment_length", "freeway", "direction", "vdstype", "district", "versions", "year", "geojson",
)

HISTORY_KEY = ("id", "year", "lanes", "segment_length", "freeway", "direction", "vdstype", "district")

# Default year of the production refresh ("this year and later").
DEFAULT_SINCE_YEAR = 2014

# Files that a year's history is spread over.
YEAR_FILES = 16


def scoped_tables(tables: MetadataTables, scope: Scope) -> MetadataTables:
    """The source rows that the history of ``scope`` is made of."""
    if scope.detector_id is None:
        return tables.replace(vds_versioned=filter_scope(tables.vds_versioned, scope))
    det = scope.detector_id
    return tables.replace(
        vds_id_all=tables.vds_id_all.filter(F.col("id") == F.lit(det)),
        vds_versioned=filter_scope(tables.vds_versioned, scope),
        vds_points_4326=tables.vds_points_4326.filter(F.col("vds_id") == F.lit(det)),
        vds_vdstype=tables.vds_vdstype.filter(F.col("vds_id") == F.lit(det)),
        vds_district=tables.vds_district.filter(F.col("vds_id") == F.lit(det)),
        vds_freeway=tables.vds_freeway.filter(F.col("vds_id") == F.lit(det)),
    )


def join_versions(dims: DataFrame, groups: DataFrame, how: str = "left") -> DataFrame:
    """Fan each detector combination out to its collapsed snapshot groups (same ``id``).

    ``left`` keeps detectors without snapshots; ``inner`` is used when a year
    scope or the all-inner form requires a snapshot.
    """
    return dims.join(groups, "id", how)


def project_properties(joined: DataFrame) -> DataFrame:
    """Shape joined rows into history records: renamed columns, date strings, GeoJSON."""
    no_dates = F.array().cast("array<string>")
    return joined.select(
        "id",
        "name",
        "cal_pm",
        "abs_pm",
        F.col("latitude").alias("latitude_4269"),
        F.col("longitude").alias("longitude_4269"),
        "lanes",
        "segment_length",
        F.col("freeway_id").alias("freeway"),
        F.col("freeway_dir").alias("direction"),
        F.col("type_id").alias("vdstype"),
        F.col("district_id").alias("district"),
        F.when(F.col("dates").isNull(), no_dates)
         .otherwise(format_versions(expand_dates(F.col("dates"), F.col("mult")))).alias("versions"),
        "year",
        point_geojson(F.col("x"), F.col("y")).alias("geojson"),
    )


def history_from_groups(dims: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    """Join detector combinations to collapsed snapshot groups and shape the records."""
    return project_properties(join_versions(dims, groups, how))


def build_history(tables: MetadataTables, scope: Scope | None = None, complete: bool = False) -> DataFrame:
    """Yearly history records of the detectors in ``scope``.

    Without a year scope, a detector without snapshots keeps one row per
    lookup combination with a null year and no dates.  With a year scope, or
    ``complete`` (every piece must exist), only detectors with snapshots in
    scope give rows.
    """
    scope = scope or Scope()
    tables = scoped_tables(tables, scope)
    how = "inner" if (complete or scope.filters_snapshots) else "left"
    tasks = snapshot_tasks(tables.vds_versioned)
    return history_from_counts(tables, count_snapshot_rows(tables.vds_versioned, tasks=tasks), how, complete, tasks)


def history_from_counts(tables: MetadataTables, counted: DataFrame, how: str = "left",
                        complete: bool = False, tasks: int | None = None) -> DataFrame:
    """History records from counted snapshot rows ``(id, version, lanes, segment_length, n)``."""
    groups = collapse_snapshots(counted, tasks=tasks)
    dims = join_complete_only(tables) if complete else detector_attributes(tables)
    return history_from_groups(dims, groups, how)


def write_history(df: DataFrame, path: str) -> None:
    """Write a history table partitioned by year, one folder per year.

    Rows are first brought together by year and a share of the detectors, so a
    year has at most ``YEAR_FILES`` files, however many tasks made them.
    """
    share = F.pmod(F.xxhash64("id"), F.lit(YEAR_FILES))
    df.repartition("year", share).write.mode("errorifexists").partitionBy("year").parquet(path)


def _maybe_publish(spark: SparkSession, df: DataFrame, output: str | None) -> DataFrame:
    if output is None:
        return df
    write_history(df, output)
    written = spark.read.parquet(output).withColumn("year", F.col("year").cast("int"))
    return written.select(*HISTORY_COLUMNS)


def yearly_history(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Whole-table yearly history, written as a table partitioned by year.

    The table goes to ``output``, or to a new folder of the shared work area;
    the returned DataFrame reads the written table.
    """
    tables = load_tables(spark, tables_dir, verify=True)
    return _maybe_publish(spark, build_history(tables), output or work_dir(spark, "yearly_history"))


def yearly_history_since(spark: SparkSession, tables_dir: str,
                         since_year: int = DEFAULT_SINCE_YEAR) -> DataFrame:
    """History of ``since_year`` and every later year (the refresh scope)."""
    return build_history(load_tables(spark, tables_dir), Scope.of(years=int(since_year)))


def yearly_history_in_years(spark: SparkSession, tables_dir: str, years=(DEFAULT_SINCE_YEAR,)) -> DataFrame:
    """History of an explicit list of years; [] gives no rows."""
    return build_history(load_tables(spark, tables_dir), Scope.of(years=list(years)))


def busiest_detector(tables: MetadataTables) -> int:
    """Id of the known detector with the most snapshot rows (smallest id on ties)."""
    top = (tables.vds_versioned.join(tables.vds_id_all.select("id"), "id", "left_semi")
           .groupBy("id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("id").asc())
           .limit(1).collect())
    if not top:
        raise ValueError("no detector has snapshots")
    return int(top[0]["id"])


def detector_history(spark: SparkSession, tables_dir: str, detector_id=None,
                     since_year: int | None = None) -> DataFrame:
    """History of one detector, optionally from ``since_year`` on.

    The id may be an integer or its decimal text.  Without one, the detector
    with the most snapshots is reported.
    """
    tables = load_tables(spark, tables_dir)
    if detector_id is None:
        detector_id = busiest_detector(tables)
    scope = Scope.of(detector_id=detector_id, years=None if since_year is None else int(since_year))
    return build_history(tables, scope)


def complete_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older form of the history that keeps only detectors with every piece present."""
    return build_history(load_tables(spark, tables_dir), complete=True)


def summarize_history_years(history: DataFrame) -> DataFrame:
    """Per year: detectors, records, dates, and detectors with more than one record."""
    per_detector = (history.filter(F.col("year").isNotNull())
                    .groupBy("id", "year")
                    .agg(F.count(F.lit(1)).alias("records"),
                         F.sum(F.size("versions")).alias("dates")))
    return (per_detector.groupBy("year")
            .agg(F.count(F.lit(1)).alias("detectors"),
                 F.sum("records").alias("records"),
                 F.sum("dates").cast("bigint").alias("dates"),
                 F.count_if(F.col("records") > 1).alias("changed"))
            .select("year", "detectors", "records", "dates", "changed"))


def history_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many detectors, records and snapshot dates each year of the history holds."""
    return summarize_history_years(build_history(load_tables(spark, tables_dir)))
