"""Data-quality reports over the metadata tables, and their landing.

These explain the gaps and multiplications the history jobs inherit from
their inputs: detectors that lose fields for lack of a lookup, snapshot dates
loaded twice, snapshots of unknown detectors, lookups with several rows for
one detector.  Each report is a few aggregations with map-side combining;
none collects a group into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.columns import point_geojson, postmile_numeric
from milepost.operators.snapshots import collapse_versions as collapse
from milepost.operators.snapshots import count_snapshot_rows, dealt_out, snapshot_tasks
from milepost.session import work_dir
from milepost.sinks.snapshots import publish
from milepost.sources.schemas import DETECTOR_REFERENCE, SOURCE_TABLES, TABLE_KEYS
from milepost.sources.tables import MetadataTables, load_tables, read_table

LOOKUP_TABLES = ("vds_points_4326", "vds_vdstype", "vds_district", "vds_freeway")

# Relative standard deviation asked of the distinct-count sketch; three
# deviations stay well inside a 5% error bound.
APPROX_RSD = 0.01


def _present(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(F.col(key).alias("id")).distinct().withColumn(flag, F.lit(True))


def _missing(flag: str) -> Column:
    return F.col(flag).isNull()


def missing_lookups(tables: MetadataTables) -> DataFrame:
    """Detectors lacking snapshots, link, type, district, freeway or geometry."""
    good_geoms = (tables.geom_points_4326
                  .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
                  .select("gid", F.lit(True).alias("geo_ok")))
    links = (tables.vds_points_4326.join(good_geoms, "gid", "left")
             .groupBy(F.col("vds_id").alias("id"))
             .agg(F.lit(True).alias("has_link"),
                  F.bool_and(F.col("geo_ok").isNotNull()).alias("all_geo")))
    flags = (tables.vds_id_all.select("id")
             .join(_present(tables.vds_versioned, "id", "has_snap"), "id", "left")
             .join(links, "id", "left")
             .join(_present(tables.vds_vdstype, "vds_id", "has_type"), "id", "left")
             .join(_present(tables.vds_district, "vds_id", "has_district"), "id", "left")
             .join(_present(tables.vds_freeway, "vds_id", "has_freeway"), "id", "left"))
    any_lookup = (F.col("has_type").isNotNull() | F.col("has_district").isNotNull()
                  | F.col("has_freeway").isNotNull())
    report = flags.select(
        "id",
        _missing("has_snap").alias("no_snapshots"),
        _missing("has_link").alias("no_link"),
        _missing("has_type").alias("no_type"),
        _missing("has_district").alias("no_district"),
        _missing("has_freeway").alias("no_freeway"),
        (F.col("has_link").isNotNull() & ~F.col("all_geo")).alias("no_geometry"),
        (_missing("has_link") & any_lookup).alias("lookups_lost"),
    )
    flag_cols = [c for c in report.columns if c != "id"]
    return report.filter(reduce(lambda a, b: a | b, [F.col(c) for c in flag_cols]))


def missing_lookups_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detectors with a gap that nulls out history fields, one flag per gap."""
    return missing_lookups(load_tables(spark, tables_dir))


def repeated_snapshots(versions: DataFrame) -> DataFrame:
    """(id, version) pairs with more than one snapshot row."""
    tasks = snapshot_tasks(versions)
    counted = count_snapshot_rows(versions, tasks=tasks)
    per_date = (dealt_out(counted, tasks, "id", "version") if tasks else counted).groupBy("id", "version").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("configurations"))
    return (per_date.filter(F.col("rows") > 1)
            .select("id", "version", "rows", "configurations",
                    (F.col("configurations") == 1).alias("exact")))


def duplicate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot dates recorded more than once for a detector."""
    return repeated_snapshots(read_table(spark, tables_dir, "vds_versioned"))


def unknown_snapshot_detectors(tables: MetadataTables) -> DataFrame:
    """Snapshot ids missing from the entity table, with row count and date range."""
    per_id = tables.vds_versioned.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("version").alias("first_version"),
        F.max("version").alias("last_version"))
    return per_id.join(tables.vds_id_all.select("id"), "id", "left_anti")


def orphan_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detectors that have snapshots but no entity row, which every history drops."""
    return unknown_snapshot_detectors(load_tables(spark, tables_dir))


def conflicts_in(df: DataFrame, table_name: str, key: str = "vds_id") -> DataFrame:
    """Keys with more than one row: rows, and distinct rows (nulls count as values)."""
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = distinct.groupBy(key).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return (per_key.filter(F.col("rows") > 1)
            .select(F.lit(table_name).alias("table_name"), F.col(key).alias("vds_id"),
                    F.col("rows").cast("bigint").alias("rows"), "distinct_rows"))


def lookup_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detectors with several rows in a lookup table, per table."""
    parts = [conflicts_in(read_table(spark, tables_dir, name), name) for name in LOOKUP_TABLES]
    return reduce(DataFrame.unionByName, parts)


def detectors_per_year(versions: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per snapshot year: exact row count and a sketch estimate of distinct detectors."""
    return (versions.groupBy(F.year("version").alias("year"))
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.approx_count_distinct("id", rsd).alias("detectors")))


def approx_detectors_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fast distinct-detector estimate per snapshot year, with exact snapshot counts."""
    return detectors_per_year(read_table(spark, tables_dir, "vds_versioned"))


def collapse_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots collapsed per detector, year and distinct lanes and segment length."""
    return collapse(read_table(spark, tables_dir, "vds_versioned"))


def postmile_numeric_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric postmile of every detector, parsed from its label."""
    return read_table(spark, tables_dir, "vds_id_all").select(
        "id", "cal_pm", postmile_numeric(F.col("cal_pm")).alias("cal_pm_numeric"))


def point_geojson_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GeoJSON point of every stored geometry, as embedded in history records."""
    return read_table(spark, tables_dir, "geom_points_4326").select(
        "gid", point_geojson(F.col("x"), F.col("y")).alias("geojson"))


def profile_table(df: DataFrame, name: str, entity_ids: DataFrame) -> DataFrame:
    """One profile row: rows, null keys, repeated rows, repeated keys, unlinked rows."""
    keys = list(TABLE_KEYS[name])
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    totals = distinct.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(null_key, F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.lit(1)).alias("distinct_rows"))
    key_count = (distinct.filter(~null_key).select(*keys).distinct()
                 .agg(F.count(F.lit(1)).alias("distinct_keys")))
    ref = DETECTOR_REFERENCE.get(name)
    if ref is None:
        unlinked = distinct.agg(F.lit(0).cast("bigint").alias("unlinked"))
    else:
        unlinked = (distinct.join(entity_ids, distinct[ref] == entity_ids["entity_id"], "left_anti")
                    .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("unlinked")))
    tag = F.lit(name).alias("table_name")
    one = (totals.select(tag, "*")
           .join(key_count.select(tag, "*"), "table_name")
           .join(unlinked.select(tag, "*"), "table_name"))
    return one.select(
        "table_name", "rows", "null_keys",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        (F.col("rows") - F.col("null_keys") - F.col("distinct_keys")).alias("repeated_keys"),
        "unlinked")


def ingest(spark: SparkSession, tables_dir: str, lake: str) -> DataFrame:
    """Read each source table with its declared schema, land it, and profile it.

    A table whose file types differ from the declared schema fails the job.
    Each table is written as a new snapshot under ``lake/<table>`` (snapshots
    partitioned by version year) and becomes current only after its write
    succeeded.  The profile is computed from the landed copies.
    """
    landed = {}
    for name in SOURCE_TABLES:
        df = read_table(spark, tables_dir, name, verify=True)
        partition = None
        if name == "vds_versioned":
            df = df.withColumn("version_year", F.year("version"))
            partition = ["version_year"]
        path = publish(spark, df, f"{lake}/{name}", partition_by=partition)
        landed[name] = spark.read.parquet(path).select(*read_table(spark, tables_dir, name).columns)
    entity_ids = landed["vds_id_all"].select(F.col("id").alias("entity_id")).distinct()
    profiles = [profile_table(landed[name], name, entity_ids) for name in SOURCE_TABLES]
    return reduce(DataFrame.unionByName, profiles)


def ingest_metadata(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Land the seven source tables with declared schemas and report on their keys."""
    return ingest(spark, tables_dir, lake or work_dir(spark, "lake"))


# Relational forms of the reports for DuckDB over views named like the tables.
DUPLICATE_SNAPSHOTS_SQL = """
SELECT id, version, CAST(sum(n) AS BIGINT) AS rows, count(*) AS configurations, count(*) = 1 AS exact
FROM (SELECT id, version, lanes, segment_length, count(*) AS n
      FROM vds_versioned GROUP BY id, version, lanes, segment_length)
GROUP BY id, version
HAVING sum(n) > 1
"""

ORPHAN_SNAPSHOTS_SQL = """
SELECT id, count(*) AS rows, min(version) AS first_version, max(version) AS last_version
FROM vds_versioned v
WHERE NOT EXISTS (SELECT 1 FROM vds_id_all e WHERE e.id = v.id)
GROUP BY id
"""

LOOKUP_CONFLICTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, vds_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM {name} GROUP BY ALL) GROUP BY vds_id HAVING sum(n) > 1"""
    for name in LOOKUP_TABLES)

MISSING_LOOKUPS_REPORT_SQL = """
SELECT * FROM (
  SELECT v.id,
         NOT EXISTS (SELECT 1 FROM vds_versioned s WHERE s.id = v.id) AS no_snapshots,
         NOT EXISTS (SELECT 1 FROM vds_points_4326 p WHERE p.vds_id = v.id) AS no_link,
         NOT EXISTS (SELECT 1 FROM vds_vdstype t WHERE t.vds_id = v.id) AS no_type,
         NOT EXISTS (SELECT 1 FROM vds_district d WHERE d.vds_id = v.id) AS no_district,
         NOT EXISTS (SELECT 1 FROM vds_freeway f WHERE f.vds_id = v.id) AS no_freeway,
         EXISTS (SELECT 1 FROM vds_points_4326 p LEFT JOIN geom_points_4326 g ON p.gid = g.gid
                 WHERE p.vds_id = v.id AND (g.gid IS NULL OR g.x IS NULL OR g.y IS NULL)) AS no_geometry,
         NOT EXISTS (SELECT 1 FROM vds_points_4326 p WHERE p.vds_id = v.id)
           AND (EXISTS (SELECT 1 FROM vds_vdstype t WHERE t.vds_id = v.id)
                OR EXISTS (SELECT 1 FROM vds_district d WHERE d.vds_id = v.id)
                OR EXISTS (SELECT 1 FROM vds_freeway f WHERE f.vds_id = v.id)) AS lookups_lost
  FROM vds_id_all v
) r
WHERE no_snapshots OR no_link OR no_type OR no_district OR no_freeway OR no_geometry OR lookups_lost
"""

POSTMILE_NUMERIC_SQL = """
SELECT id, cal_pm, TRY_CAST(regexp_replace(cal_pm, '[^0-9.^]', '', 'g') AS DECIMAL(12,3)) AS cal_pm_numeric
FROM vds_id_all
"""


def _profile_sql(name: str) -> str:
    keys = TABLE_KEYS[name]
    null_key = " OR ".join(f"{k} IS NULL" for k in keys)
    key_list = ", ".join(keys)
    ref = DETECTOR_REFERENCE.get(name)
    unlinked = ("0" if ref is None else
                f"(SELECT count(*) FROM {name} t WHERE NOT EXISTS "
                f"(SELECT 1 FROM vds_id_all e WHERE e.id = t.{ref}))")
    return f"""SELECT '{name}' AS table_name,
       (SELECT count(*) FROM {name}) AS rows,
       (SELECT count(*) FROM {name} WHERE {null_key}) AS null_keys,
       (SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows,
       (SELECT count(*) FROM {name} WHERE NOT ({null_key}))
         - (SELECT count(*) FROM (SELECT DISTINCT {key_list} FROM {name} WHERE NOT ({null_key}))) AS repeated_keys,
       CAST({unlinked} AS BIGINT) AS unlinked"""


INGEST_METADATA_SQL = "\nUNION ALL\n".join(_profile_sql(name) for name in SOURCE_TABLES)


def changes_of_configuration(versions: DataFrame) -> DataFrame:
    """Release dates on which a detector's configuration differs from its previous release.

    The configuration of a detector on a date is the sorted set of distinct
    (lanes, segment_length) pairs among its rows of that date (nulls count as
    values), so repeated rows change nothing.  The window runs over one row
    per detector and date, never over raw rows, so a detector with a huge
    number of repeated rows costs no more than its number of dates.
    """
    per_date = (count_snapshot_rows(versions)
                .groupBy("id", "version")
                .agg(F.array_sort(F.collect_list(F.struct("lanes", "segment_length"))).alias("configurations")))
    order = Window.partitionBy("id").orderBy("version")
    with_previous = per_date.select(
        "id", "version", "configurations",
        F.lag("version").over(order).alias("previous_version"),
        F.lag("configurations").over(order).alias("previous_configurations"))
    return (with_previous
            .filter(F.col("previous_version").isNotNull()
                    & ~F.col("configurations").eqNullSafe(F.col("previous_configurations")))
            .select("id", "version", "previous_version", "previous_configurations", "configurations"))


def configuration_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each detector's lanes or segment length changed between consecutive releases."""
    return changes_of_configuration(read_table(spark, tables_dir, "vds_versioned"))
