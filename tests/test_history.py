"""Yearly history: against a plain Python calculation, its scopes, and hand-made edge cases."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from milepost.operators.scope import Scope
from milepost.plans import history
from milepost.sources.tables import load_tables
from tests import expected
from tests.helpers import assert_same_rows, d, dec, rows_of

KEY = list(history.HISTORY_KEY)


@pytest.mark.parametrize("which", ["odd", "sf"])
def test_history_equals_the_calculation(spark, which, odd_dir, sf_dir, duck_odd, duck_sf):
    folder, con = (odd_dir, duck_odd) if which == "odd" else (sf_dir, duck_sf)
    got = history.build_history(load_tables(spark, folder))
    assert tuple(got.columns) == history.HISTORY_COLUMNS
    assert_same_rows(rows_of(got), expected.as_counter(expected.history(con)))


def test_written_history_is_partitioned_by_year(spark, tiny_dir, scratch):
    out = f"{scratch}/history"
    df = history.yearly_history(spark, tiny_dir, output=out)
    import os
    assert any(name.startswith("year=") for name in os.listdir(out))
    assert rows_of(df) == rows_of(history.build_history(load_tables(spark, tiny_dir)))


def test_since_and_in_years_equal_the_whole_history_restricted(spark, odd_dir):
    tables = load_tables(spark, odd_dir)
    full = history.build_history(tables).cache()
    since = history.build_history(tables, Scope.of(years=2014))
    assert_same_rows(rows_of(since), rows_of(full.filter(F.col("year") >= 2014)))
    listed = history.build_history(tables, Scope.of(years=[2009, 2012, 2012]))
    assert_same_rows(rows_of(listed), rows_of(full.filter(F.col("year").isin(2009, 2012))))
    assert history.build_history(tables, Scope.of(years=[])).count() == 0
    full.unpersist()


def test_detector_history_accepts_text_ids(spark, odd_dir):
    tables = load_tables(spark, odd_dir)
    busiest = history.busiest_detector(tables)
    full = history.build_history(tables).filter(F.col("id") == busiest)
    as_int = history.build_history(tables, Scope.of(detector_id=busiest))
    as_text = history.build_history(tables, Scope.of(detector_id=str(busiest)))
    assert rows_of(as_int) == rows_of(as_text) == rows_of(full)
    assert as_int.count() > 0
    assert history.detector_history(spark, odd_dir, detector_id=-42).count() == 0


def test_complete_history_keeps_rows_with_every_piece(spark, odd_dir):
    tables = load_tables(spark, odd_dir)
    complete = history.build_history(tables, complete=True)
    assert complete.filter(F.col("year").isNull() | (F.size("versions") == 0)).count() == 0
    assert complete.filter(F.col("vdstype").isNull() & F.col("district").isNull()).count() == 0


def _edge_tables(made_tables):
    # Made-up detectors: 1 has no point link, 2 has a link to a missing geometry,
    # 3 changes lanes 2, 3, 2 within one year and has a repeated snapshot row,
    # 4 has no snapshot at all, 5 has two type rows with one value.
    return made_tables(
        vds_id_all=[(1, "A St", "R1.000", 1.0, dec("37.000001"), dec("-121.000001")),
                    (2, "B St", "2.500", 2.5, None, None),
                    (3, "C St", None, None, dec("38.5"), dec("-120.5")),
                    (4, "D St", "4", 4.0, None, None),
                    (5, "E St", "5", 5.0, None, None)],
        vds_versioned=[(1, d("2010-05-01"), 2, dec("1.500")),
                       (2, d("2010-05-01"), 2, dec("3.698")),
                       (3, d("2011-01-10"), 2, dec("1.000")),
                       (3, d("2011-02-10"), 3, dec("1.000")),
                       (3, d("2011-03-10"), 2, dec("1.000")),
                       (3, d("2011-03-10"), 2, dec("1.000")),
                       (3, d("2011-12-31"), None, None),
                       (5, d("2012-06-01"), 1, dec("0.500")),
                       (99, d("2012-06-01"), 1, dec("0.500"))],
        vds_points_4326=[(2, 20), (3, 30), (4, 40), (5, 50)],
        geom_points_4326=[(30, -120.25, 38.75), (40, None, None), (50, -119.0, 37.0)],
        vds_vdstype=[(1, "ML"), (2, "OR"), (3, "ML"), (5, "ML"), (5, "ML")],
        vds_district=[(1, 4), (2, 4), (3, 10), (5, 7)],
        vds_freeway=[(1, 5, "N"), (2, 5, "S"), (3, 99, "E"), (5, 80, "W")],
    )


def test_edge_cases(spark, made_tables):
    folder = _edge_tables(made_tables)
    rows = {(r["id"], r["year"], r["lanes"]): r for r in history.build_history(load_tables(spark, folder)).collect()}
    one = rows[(1, 2010, 2)]
    assert (one["vdstype"], one["district"], one["freeway"], one["geojson"]) == (None, None, None, None)
    two = rows[(2, 2010, 2)]
    assert (two["vdstype"], two["district"], two["geojson"]) == ("OR", 4, None)
    assert rows[(3, 2011, 2)]["versions"] == ["2011-01-10", "2011-03-10", "2011-03-10"]
    assert rows[(3, 2011, 3)]["versions"] == ["2011-02-10"]
    assert rows[(3, 2011, None)]["versions"] == ["2011-12-31"]
    assert rows[(3, 2011, 2)]["geojson"]["coordinates"] == [-120.25, 38.75]
    four = rows[(4, None, None)]
    assert four["versions"] == [] and four["geojson"] is None
    assert rows[(5, 2012, 1)]["versions"] == ["2012-06-01", "2012-06-01"]
    assert not any(key[0] == 99 for key in rows)
    assert Counter(k[0] for k in rows) == Counter({1: 1, 2: 1, 3: 3, 4: 1, 5: 1})


def test_history_year_summary(spark, odd_dir, duck_odd):
    got = history.summarize_history_years(history.build_history(load_tables(spark, odd_dir)))
    assert_same_rows(rows_of(got), expected.as_counter(expected.year_summary(duck_odd)))


def test_complete_history_equals_the_calculation(spark, odd_dir, duck_odd):
    got = history.build_history(load_tables(spark, odd_dir), complete=True)
    assert_same_rows(rows_of(got), expected.as_counter(expected.history(duck_odd, complete=True)))
