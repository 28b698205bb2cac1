"""Roster of detectors in service, and the spans it is built from.

A detector is active when it appears in its district's newest snapshot.  The
roster lists each active detector with its first and latest configuration,
its location, lookups and numeric postmile, and is published as a view.

Semantics: snapshots are tied to a
district through ``vds_district`` directly (not through the point link);
every combination of snapshot rows at the first and last date, and of type
and freeway rows, gives a row; type, freeway and geometry are found through
the point link, so a detector without one gets nulls there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.columns import postmile_numeric
from milepost.operators.lookups import detector_attributes
from milepost.operators.spans import district_latest as newest_of_spans
from milepost.operators.spans import (
    district_latest_of,
    first_last_rows,
    repeat_rows,
    service_spans,
    with_district_latest,
)
from milepost.sources.tables import MetadataTables, load_tables

ROSTER_COLUMNS = (
    "id", "name", "cal_pm", "abs_pm", "latitude", "longitude", "freeway_id", "freeway_dir", "vdstype",
    "deployed", "latest_update", "deployed_lanes", "deployed_length", "latest_lanes", "latest_length",
    "district", "gid", "geom", "cal_pm_numeric",
)


def spans_of(tables: MetadataTables) -> DataFrame:
    return service_spans(tables.vds_versioned, tables.vds_district)


def latest_of(tables: MetadataTables) -> DataFrame:
    return district_latest_of(tables.vds_versioned, tables.vds_district)


def build_roster(tables: MetadataTables, legacy_latest_lanes: bool = False) -> DataFrame:
    """Active detectors with first/latest configuration, location and lookups."""
    return roster_from_spans(tables, spans_of(tables), legacy_latest_lanes, latest_of(tables))


def filter_current(spans: DataFrame) -> DataFrame:
    """Spans whose last date is their district's newest date: detectors still in service."""
    return spans.filter(F.col("latest") == F.col("latest_update"))


def enrich_active(tables: MetadataTables, rows: DataFrame) -> DataFrame:
    """Attach entity, point link, type, freeway and geometry to active rows.

    The entity row is required (inner); the link and its lookups are optional
    (left), found through the link as in the history.
    """
    attrs = detector_attributes(tables, types=True, districts=False, freeways=True)
    return attrs.join(rows, "id").withColumn("copies", F.col("copies") * F.col("mult"))


def roster_from_spans(tables: MetadataTables, spans: DataFrame, legacy_latest_lanes: bool = False,
                      latest: DataFrame | None = None) -> DataFrame:
    """The roster from service spans (see ``operators.spans.service_spans``)."""
    latest = latest if latest is not None else newest_of_spans(spans)
    active = filter_current(with_district_latest(spans, latest, tables.vds_district))
    joined = enrich_active(tables, first_last_rows(active, legacy_latest_lanes))
    shaped = joined.select(
        "id", "name", "cal_pm", "abs_pm", "latitude", "longitude", "freeway_id", "freeway_dir",
        F.col("type_id").alias("vdstype"),
        "deployed", "latest_update", "deployed_lanes", "deployed_length", "latest_lanes", "latest_length",
        "district",
        F.col("geom_gid").alias("gid"),
        F.when(F.col("geom_gid").isNotNull(), F.struct("x", "y")).alias("geom"),
        postmile_numeric(F.col("cal_pm")).alias("cal_pm_numeric"),
        "copies",
    )
    return repeat_rows(shaped, "copies")


def active_roster(spark: SparkSession, tables_dir: str, view: str = "active_roster") -> DataFrame:
    """Detectors still in service, published as the temporary view ``view``."""
    roster = build_roster(load_tables(spark, tables_dir))
    roster.createOrReplaceTempView(view)
    return spark.table(view)


def active_roster_legacy(spark: SparkSession, tables_dir: str, view: str = "active_roster_legacy") -> DataFrame:
    """The roster as first published, with latest lanes read from the first snapshot."""
    roster = build_roster(load_tables(spark, tables_dir), legacy_latest_lanes=True)
    roster.createOrReplaceTempView(view)
    return spark.table(view)


def service_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last snapshot date and snapshot count of every detector in its district."""
    return spans_of(load_tables(spark, tables_dir)).select("id", "district", "deployed", "latest", "snapshots")


def district_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest snapshot date of each district."""
    return latest_of(load_tables(spark, tables_dir))


def first_last_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lanes and segment length at each detector's first and last snapshot."""
    rows = first_last_rows(spans_of(load_tables(spark, tables_dir)))
    shaped = rows.select("id", "district", "deployed", "latest", "deployed_lanes", "deployed_length",
                         "latest_lanes", "latest_length", "copies")
    return repeat_rows(shaped, "copies")


def retired(tables: MetadataTables) -> DataFrame:
    spans = with_district_latest(spans_of(tables), latest_of(tables), tables.vds_district)
    gone = spans.filter(F.col("latest") < F.col("latest_update"))
    known = tables.vds_id_all.select("id", F.lit(True).alias("in_entities"))
    return (gone.join(known, "id", "left")
            .select("id", "district", "deployed", "latest",
                    F.col("latest_update").alias("district_latest"),
                    F.coalesce(F.col("in_entities"), F.lit(False)).alias("in_entities")))


def retired_detectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detectors missing from their district's newest snapshot, with their last date."""
    return retired(load_tables(spark, tables_dir))


def roster_summary(tables: MetadataTables) -> DataFrame:
    spans = with_district_latest(spans_of(tables), latest_of(tables), tables.vds_district)
    counts = spans.groupBy("district").agg(
        F.max("latest_update").alias("latest_update"),
        F.count(F.lit(1)).alias("detectors"),
        F.count_if(F.col("latest") == F.col("latest_update")).alias("active"),
        F.min("deployed").alias("first_deployed"))
    return counts.select("district", "latest_update", "detectors", "active",
                         (F.col("detectors") - F.col("active")).alias("retired"), "first_deployed")


def district_roster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district: detectors, active and retired as of its newest snapshot."""
    return roster_summary(load_tables(spark, tables_dir))
