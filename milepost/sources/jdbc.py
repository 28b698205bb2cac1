"""Reading the metadata tables straight from the relational database.

Each table is read in parallel slices of similar size on its numeric key: the
quantiles of the key are asked of the database first (one aggregate query), then
Spark issues one range query per task.  The point geometry is selected
as plain longitude/latitude columns, so no geometry type reaches Spark.
Column names and types are those of ``sources.schemas``; a table whose
columns differ fails on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.sources.schemas import SCHEMAS
from milepost.sources.slices import slice_predicates
from milepost.sources.tables import MetadataTables

# Numeric column each table is sliced on.
SLICE_COLUMNS = {
    "vds_id_all": "id",
    "vds_versioned": "id",
    "vds_points_4326": "vds_id",
    "vds_vdstype": "vds_id",
    "vds_district": "vds_id",
    "vds_freeway": "vds_id",
    "geom_points_4326": "gid",
}

# What each table is read as; the geometry is split into x and y.
TABLE_QUERIES = {
    "geom_points_4326": "(SELECT gid, ST_X(geom) AS x, ST_Y(geom) AS y FROM geom_points_4326) AS g",
}


def table_source(name: str) -> str:
    return TABLE_QUERIES.get(name, name)


def bounds_query(name: str, slices: int) -> str:
    """A PostgreSQL query for the keys that end all slices of a table but the last."""
    shares = ", ".join(str(k / slices) for k in range(1, slices))
    ordered = f"percentile_disc(ARRAY[{shares}]) WITHIN GROUP (ORDER BY {SLICE_COLUMNS[name]})"
    return f"(SELECT DISTINCT unnest({ordered}) AS bound FROM {name}) AS bounds"


def table_predicates(spark: SparkSession, url: str, name: str, properties: dict, slices: int) -> list[str]:
    """Conditions that cut a table into at most ``slices`` parts of similar size."""
    if slices < 2:
        return slice_predicates(SLICE_COLUMNS[name], [])
    rows = spark.read.jdbc(url, bounds_query(name, slices), properties=properties).collect()
    return slice_predicates(SLICE_COLUMNS[name], sorted(int(row["bound"]) for row in rows if row["bound"] is not None))


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict, partitions: int = 64,
                    fetch_size: int = 10000) -> DataFrame:
    """One table as a DataFrame read in up to ``partitions`` parallel key ranges."""
    props = {"fetchsize": str(fetch_size)} | properties
    df = spark.read.jdbc(url, table_source(name), predicates=table_predicates(spark, url, name, props, partitions), properties=props)
    wanted = SCHEMAS[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in wanted.fields])


def load_jdbc_tables(spark: SparkSession, url: str, properties: dict, partitions: int = 64) -> MetadataTables:
    """The seven metadata tables from a relational database."""
    return MetadataTables(**{
        name: read_jdbc_table(spark, url, name, properties, partitions)
        for name in MetadataTables.__dataclass_fields__
    })
