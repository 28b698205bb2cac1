"""Declared schemas of the source tables.

The relational side has a fixed schema, so every table is read with the
schema below instead of trusting what a file says.  The document store is
schemaless and is only ever read as ``(doc_id, body)`` text.
"""

from pyspark.sql import types as T

VDS_ID_ALL = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("cal_pm", T.StringType()),
    T.StructField("abs_pm", T.DoubleType()),
    T.StructField("latitude", T.DecimalType(9, 6)),
    T.StructField("longitude", T.DecimalType(9, 6)),
])

VDS_VERSIONED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("version", T.DateType()),
    T.StructField("lanes", T.IntegerType()),
    T.StructField("segment_length", T.DecimalType(9, 3)),
])

VDS_POINTS_4326 = T.StructType([
    T.StructField("vds_id", T.LongType()),
    T.StructField("gid", T.LongType()),
])

GEOM_POINTS_4326 = T.StructType([
    T.StructField("gid", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

VDS_VDSTYPE = T.StructType([
    T.StructField("vds_id", T.LongType()),
    T.StructField("type_id", T.StringType()),
])

VDS_DISTRICT = T.StructType([
    T.StructField("vds_id", T.LongType()),
    T.StructField("district_id", T.IntegerType()),
])

VDS_FREEWAY = T.StructType([
    T.StructField("vds_id", T.LongType()),
    T.StructField("freeway_id", T.IntegerType()),
    T.StructField("freeway_dir", T.StringType()),
])

TRACKING_DOCS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("body", T.StringType()),
])

# The seven relational tables, in the order the jobs name them.
SOURCE_TABLES = (
    "vds_id_all",
    "vds_versioned",
    "vds_points_4326",
    "vds_vdstype",
    "vds_district",
    "vds_freeway",
    "geom_points_4326",
)

SCHEMAS = {
    "vds_id_all": VDS_ID_ALL,
    "vds_versioned": VDS_VERSIONED,
    "vds_points_4326": VDS_POINTS_4326,
    "vds_vdstype": VDS_VDSTYPE,
    "vds_district": VDS_DISTRICT,
    "vds_freeway": VDS_FREEWAY,
    "geom_points_4326": GEOM_POINTS_4326,
    "tracking_docs": TRACKING_DOCS,
    "tracking_conflicts": TRACKING_DOCS,
}

# Key columns of each table, used by the landing profile.
TABLE_KEYS = {
    "vds_id_all": ("id",),
    "vds_versioned": ("id", "version"),
    "vds_points_4326": ("vds_id",),
    "vds_vdstype": ("vds_id",),
    "vds_district": ("vds_id",),
    "vds_freeway": ("vds_id",),
    "geom_points_4326": ("gid",),
}

# Column of each table that refers to a detector of vds_id_all.
DETECTOR_REFERENCE = {
    "vds_versioned": "id",
    "vds_points_4326": "vds_id",
    "vds_vdstype": "vds_id",
    "vds_district": "vds_id",
    "vds_freeway": "vds_id",
}
