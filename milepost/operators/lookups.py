"""Attaching the lookup tables to detectors.

Semantics: the point link is joined on
``id = vds_id``, and type, district and freeway are looked up by the
**link's** ``vds_id``, so a detector without a point link also gets null
type, district and freeway.  Geometry is found through the link's ``gid``.
Every combination of matching rows counts.

Plan shape: each lookup is first reduced to its distinct values per detector
with a count ``n`` (partial aggregation runs map-side, so a detector with a
huge number of repeated lookup rows costs one row per distinct value).  The
joins are then keyed on the detector id itself, with "has a link" as an
extra condition, so the growing detector side keeps one hash partitioning on
``id`` and is never re-shuffled between joins.  The product of the counts is
carried as ``mult``: it repeats snapshot dates instead of repeating rows.
Small lookup sides are broadcast by adaptive execution from their measured
size, never by a fixed hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.sources.tables import MetadataTables


def _counted(df: DataFrame, key: str, values: list[str], prefix: str) -> DataFrame:
    agg = df.groupBy(key, *values).agg(F.count(F.lit(1)).alias(f"{prefix}_n"))
    return agg.withColumnRenamed(key, f"{prefix}_key")


def join_geometry(links: DataFrame, geoms: DataFrame, how: str = "left") -> DataFrame:
    """Resolve each link's ``gid`` to its point: adds ``geom_gid`` (null without a row), ``x``, ``y``.

    The geometry is attached to the (small, one row per detector) link table
    rather than to the fanned-out history, so it is looked up once per detector.
    """
    counted = (geoms.groupBy("gid", "x", "y").agg(F.count(F.lit(1)).alias("g_n"))
               .withColumnRenamed("gid", "geom_gid"))
    joined = links.join(counted, links.gid == counted.geom_gid, how)
    return joined.withColumn("l_n", F.col("l_n") * F.coalesce(F.col("g_n"), F.lit(1))).drop("g_n")


def point_links(tables: MetadataTables, inner: bool = False) -> DataFrame:
    """Point link of each detector with its geometry: link_id, gid, geom_gid, x, y, l_n."""
    links = _counted(tables.vds_points_4326, "vds_id", ["gid"], "l").withColumnRenamed("l_key", "link_id")
    return join_geometry(links, tables.geom_points_4326, "inner" if inner else "left")


def join_point_link(entities: DataFrame, links: DataFrame, how: str = "left") -> DataFrame:
    """Attach the point link (and its geometry) on ``id = vds_id``; keeps unlinked detectors."""
    return entities.join(links, F.col("id") == F.col("link_id"), how)


def join_lookup(dims: DataFrame, table: DataFrame, values: list[str], prefix: str,
                how: str = "left") -> DataFrame:
    """Attach one lookup by the point link's ``vds_id``, as distinct values with a count.

    The join is keyed on the detector id with "has a link" as an extra
    condition: the same rows as keying on the link's id, but the detector
    side keeps its partitioning on ``id``.
    """
    counted = _counted(table, "vds_id", values, prefix)
    cond = (F.col("id") == F.col(f"{prefix}_key")) & F.col("link_id").isNotNull()
    return dims.join(counted, cond, how).drop(f"{prefix}_key")


def join_lookups(dims: DataFrame, tables: MetadataTables, types: bool = True, districts: bool = True,
                 freeways: bool = True, how: str = "left") -> DataFrame:
    """Attach type, district and freeway through the point link; ``mult`` counts the combinations."""
    wanted = []
    if types:
        wanted.append((tables.vds_vdstype, ["type_id"], "t"))
    if districts:
        wanted.append((tables.vds_district, ["district_id"], "d"))
    if freeways:
        wanted.append((tables.vds_freeway, ["freeway_id", "freeway_dir"], "f"))
    mult = F.coalesce(F.col("l_n"), F.lit(1))
    for table, values, prefix in wanted:
        dims = join_lookup(dims, table, values, prefix, how)
        mult = mult * F.coalesce(F.col(f"{prefix}_n"), F.lit(1))
    drop = ["l_n"] + [f"{p}_n" for _, _, p in wanted]
    return dims.withColumn("mult", mult).drop(*drop)


def detector_attributes(tables: MetadataTables, types: bool = True, districts: bool = True,
                        freeways: bool = True, inner: bool = False,
                        entities: DataFrame | None = None) -> DataFrame:
    """Detectors with their point link, lookups and geometry, one row per distinct combination.

    Columns: the ``vds_id_all`` columns, ``link_id``, ``gid``, ``geom_gid``,
    ``x``, ``y``, ``type_id``, ``district_id``, ``freeway_id``,
    ``freeway_dir`` (those requested) and ``mult``, the number of raw row
    combinations the row stands for.  ``inner`` requires every piece (the
    older all-inner form of the history).
    """
    how = "inner" if inner else "left"
    dims = entities if entities is not None else tables.vds_id_all
    dims = join_point_link(dims, point_links(tables, inner=inner), how)
    return join_lookups(dims, tables, types, districts, freeways, how)


def join_complete_only(tables: MetadataTables, entities: DataFrame | None = None) -> DataFrame:
    """The older all-inner attachment: only detectors with a link, type, district,
    freeway and geometry row, every combination counted."""
    return detector_attributes(tables, inner=True, entities=entities)
