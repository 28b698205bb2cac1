"""Roster and data-quality reports against SQL or a plain Python calculation, plus column cases."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from milepost.functions.columns import parse_version_list, point_geojson, postmile_numeric
from milepost.plans import quality, roster
from tests.helpers import assert_same_rows, rows_of, rows_of_sql


def test_ingest_profile_and_landing(spark, odd_dir, duck_odd, scratch):
    got = quality.ingest(spark, odd_dir, scratch + "/lake")
    assert_same_rows(rows_of(got), rows_of_sql(duck_odd, quality.INGEST_METADATA_SQL))
    from milepost.sinks.snapshots import current_snapshot
    landed = current_snapshot(spark, scratch + "/lake/vds_versioned")
    assert spark.read.parquet(landed).count() == spark.read.parquet(f"{odd_dir}/vds_versioned.parquet").count()


def test_ingest_fails_on_a_type_mismatch(spark, scratch):
    bad = scratch + "/bad"
    spark.createDataFrame([(1, "x")], "id string, name string").write.parquet(bad + "/vds_id_all.parquet")
    from milepost.sources.tables import SchemaMismatch
    with pytest.raises(SchemaMismatch):
        quality.ingest(spark, bad, scratch + "/lake")


def test_roster_and_retired_cover_every_span(spark, odd_dir):
    spans = roster.service_span(spark, odd_dir).select("id", "district")
    active = roster.active_roster(spark, odd_dir).select("id", "district").distinct()
    gone = roster.retired_detectors(spark, odd_dir).select("id", "district")
    known = spark.read.parquet(f"{odd_dir}/vds_id_all.parquet").select("id")
    assert active.join(gone, ["id", "district"]).count() == 0
    assert spans.join(known, "id").subtract(active.unionByName(gone)).count() == 0
    assert spark.sql("SELECT count(*) FROM active_roster").first()[0] > 0


def test_collapse_versions_keeps_every_row(spark, odd_dir):
    collapsed = quality.collapse_versions(spark, odd_dir)
    total = spark.read.parquet(f"{odd_dir}/vds_versioned.parquet").count()
    assert collapsed.agg(F.sum("snapshots")).first()[0] == total
    exploded = collapsed.select("id", F.explode("versions").alias("version"))
    source = spark.read.parquet(f"{odd_dir}/vds_versioned.parquet").select("id", "version")
    assert rows_of(exploded) == rows_of(source)
    bad = collapsed.filter((F.col("first_version") != F.col("versions")[0]) | (F.size("versions") != F.col("snapshots")))
    assert bad.count() == 0


def test_approx_detectors_within_five_percent(spark, sf_dir):
    got = {r["year"]: r for r in quality.approx_detectors_per_year(spark, sf_dir).collect()}
    versions = spark.read.parquet(f"{sf_dir}/vds_versioned.parquet")
    exact = versions.groupBy(F.year("version").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("ids")).collect()
    assert set(got) == {r["year"] for r in exact}
    for r in exact:
        assert got[r["year"]]["snapshots"] == r["n"]
        assert abs(got[r["year"]]["detectors"] - r["ids"]) <= 0.05 * r["ids"]


def test_postmile_cases(spark):
    labels = ["R14.045", "-1.5", " 7.2 ", "R14.045L", "R", "", "1^2", "12.5.3", "１２", None,
              "1234567890.5", "123456789.0005", "5."]
    df = spark.createDataFrame([(x,) for x in labels], "cal_pm string")
    got = [r[0] for r in df.select(postmile_numeric(F.col("cal_pm"))).collect()]
    want = ["14.045", "1.500", "7.200", "14.045", None, None, None, None, None, None, None, "123456789.001", "5.000"]
    assert [None if g is None else str(g) for g in got] == want


def test_point_geojson_and_version_text(spark):
    df = spark.createDataFrame([(-121.33, 37.927), (None, 1.0)], "x double, y double")
    got = [r[0] for r in df.select(point_geojson("x", "y")).collect()]
    assert got[0]["coordinates"] == [-121.33, 37.927] and got[0]["crs"]["properties"]["name"] == "EPSG:4326"
    assert got[1] is None
    texts = spark.createDataFrame([("{2012-09-25,2012-01-04,junk,2012-01-04 00:00:00}",), (None,)], "t string")
    parsed = [r[0] for r in texts.select(parse_version_list("t")).collect()]
    import datetime as dt
    assert parsed[0] == [dt.date(2012, 1, 4), dt.date(2012, 1, 4), dt.date(2012, 9, 25)]
    assert parsed[1] is None


def test_decimal_text_keeps_scale(spark):
    df = spark.createDataFrame([(decimal.Decimal("3.698"), decimal.Decimal("0.000100"))],
                               "a decimal(9,3), b decimal(9,6)")
    assert df.select(F.col("a").cast("string"), F.col("b").cast("string")).first() == ("3.698", "0.000100")


def test_configuration_changes_match_python(spark, odd_dir, duck_odd):
    from collections import defaultdict
    per = defaultdict(lambda: defaultdict(set))
    for i, v, lanes, length in duck_odd.sql("SELECT id, version, lanes, segment_length FROM vds_versioned").fetchall():
        per[i][v].add((lanes, None if length is None else str(length)))

    def ordered(configs):
        return tuple(sorted(configs, key=lambda c: (c[0] is not None, c[0] or 0, c[1] is not None, c[1] or "")))

    want = set()
    for i, dates in per.items():
        days = sorted(dates)
        for before, after in zip(days, days[1:]):
            if dates[before] != dates[after]:
                want.add((i, after.isoformat(), before.isoformat(), ordered(dates[before]), ordered(dates[after])))
    def conf(cs):
        return tuple((c["lanes"], None if c["segment_length"] is None else str(c["segment_length"])) for c in cs)

    got = set()
    for r in quality.configuration_changes(spark, odd_dir).collect():
        got.add((r["id"], r["version"].isoformat(), r["previous_version"].isoformat(),
                 conf(r["previous_configurations"]), conf(r["configurations"])))
    assert got == want and len(got) > 0
