"""Parsers for values delivered as text by the older export path.

The old export sent version lists as array text (``{2012-09-25,2012-10-04}``)
and point geometry as GeoJSON text.  These jobs turn such text back into the
typed values the history uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.columns import parse_geojson, parse_version_list


def geojson_from_text(df: DataFrame, text_col: str = "geojson_text", key: str = "gid") -> DataFrame:
    """``(key, geojson)``: GeoJSON point text parsed into the nested struct; null stays null."""
    return df.select(key, parse_geojson(F.col(text_col)).alias("geojson"))


def versions_from_text(df: DataFrame, text_col: str = "versions_text",
                       keys: tuple[str, ...] = ("id", "year")) -> DataFrame:
    """``(*keys, versions)``: array text turned into an ascending date list, repeats kept."""
    return df.select(*keys, parse_version_list(F.col(text_col)).alias("versions"))
