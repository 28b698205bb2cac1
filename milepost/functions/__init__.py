"""Column expressions shared by the jobs; all are built-in Spark functions."""

from milepost.functions.columns import (
    GEOJSON_POINT_TYPE,
    document_body,
    format_versions,
    json_type,
    parse_geojson,
    parse_version_list,
    point_geojson,
    postmile_numeric,
    sort_versions,
    version_year,
    year_start,
)

__all__ = [
    "GEOJSON_POINT_TYPE",
    "document_body",
    "format_versions",
    "json_type",
    "parse_geojson",
    "parse_version_list",
    "point_geojson",
    "postmile_numeric",
    "sort_versions",
    "version_year",
    "year_start",
]
