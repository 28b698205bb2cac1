"""Where metadata or detection is missing: gaps between releases, and between detectors along a road."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.operators.spans import join_version_district
from milepost.plans.roster import build_roster
from milepost.sources.tables import MetadataTables, load_tables

MAINLINE = "ML"


def release_gaps(tables: MetadataTables) -> DataFrame:
    """Per district its releases and the longest time between two successive ones, the earliest on a tie.

    A district has at most one release a day, so its distinct dates are few, however many rows it has.
    """
    dates = join_version_district(tables.vds_versioned, tables.vds_district).select("district", "version").distinct()
    before = F.lag("version").over(Window.partitionBy("district").orderBy("version"))
    gaps = dates.withColumn("before", before).withColumn("days", F.date_diff("version", "before"))
    longest = F.max(F.when(F.col("days").isNotNull(), F.struct("days", (-F.unix_date("before")).alias("earliest"), "before", "version")))
    return gaps.groupBy("district").agg(F.count(F.lit(1)).alias("releases"), longest.alias("gap")).select(
        "district", "releases", F.col("gap.before").alias("gap_start"), F.col("gap.version").alias("gap_end"), "gap.days")


def district_release_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest time without a metadata release in each district, to spot missed loads."""
    return release_gaps(load_tables(spark, tables_dir))


def neighbours_on_road(roster: DataFrame) -> DataFrame:
    """Mainline detectors of ``roster`` along each freeway and direction, with the next one and its distance."""
    mainline = F.upper(F.trim("vdstype")) == MAINLINE
    placed = roster.filter(mainline & F.col("freeway_id").isNotNull() & F.col("freeway_dir").isNotNull()
                           & (F.abs("abs_pm") < float("inf")))
    rows = placed.select("id", F.col("freeway_id").alias("freeway"), F.col("freeway_dir").alias("direction"), "abs_pm").distinct()
    along = Window.partitionBy("freeway", "direction").orderBy("abs_pm", "id")
    return rows.select("*", F.lead("id").over(along).alias("next_id"),
                       (F.lead("abs_pm").over(along) - F.col("abs_pm")).alias("distance"))


def freeway_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active mainline detectors in order along each road, to find stretches without detection."""
    return neighbours_on_road(build_roster(load_tables(spark, tables_dir)))


DISTRICT_RELEASE_GAPS_SQL = """
WITH dates AS (
    SELECT DISTINCT district_id AS district, version FROM vds_versioned JOIN vds_district ON id = vds_id
), gaps AS (
    SELECT *, lag(version) OVER (PARTITION BY district ORDER BY version) AS before FROM dates
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY district ORDER BY version - before DESC NULLS LAST, version) AS place,
           count(*) OVER (PARTITION BY district) AS releases
    FROM gaps
)
SELECT district, releases, before AS gap_start, CASE WHEN before IS NOT NULL THEN version END AS gap_end,
       CAST(version - before AS INT) AS days
FROM ranked WHERE place = 1
"""

FREEWAY_NEIGHBOURS_SQL = """
WITH placed AS (
    SELECT DISTINCT id, freeway_id AS freeway, freeway_dir AS direction, abs_pm FROM active_roster
    WHERE upper(trim(vdstype)) = 'ML' AND freeway_id IS NOT NULL AND freeway_dir IS NOT NULL AND isfinite(abs_pm)
)
SELECT *, lead(id) OVER road AS next_id, lead(abs_pm) OVER road - abs_pm AS distance
FROM placed WINDOW road AS (PARTITION BY freeway, direction ORDER BY abs_pm, id)
"""
