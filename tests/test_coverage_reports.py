"""Release gaps and neighbours along a road against their relational forms."""

from __future__ import annotations

from milepost.plans import coverage
from milepost.plans.roster import active_roster
from tests.conftest import duck_views
from tests.helpers import assert_same_rows, d, rows_of, rows_of_sql


def test_release_gaps(spark, odd_dir, duck_odd, made_tables):
    assert_same_rows(rows_of(coverage.district_release_gaps(spark, odd_dir)), rows_of_sql(duck_odd, coverage.DISTRICT_RELEASE_GAPS_SQL))
    dates = ["2014-01-01", "2014-01-03", "2014-01-03", "2014-01-05"]
    folder = made_tables(vds_versioned=[(1, d(date), 1, None) for date in dates] + [(2, d("2014-01-01"), 1, None)],
                         vds_district=[(1, 7), (2, 8)])
    got = sorted(map(tuple, coverage.district_release_gaps(spark, folder).collect()))
    assert got == [(7, 3, d("2014-01-01"), d("2014-01-03"), 2), (8, 1, None, None, None)]


def test_neighbours_along_a_road(spark, odd_dir):
    duck = duck_views(odd_dir)
    roster = active_roster(spark, odd_dir).select("id", "vdstype", "freeway_id", "freeway_dir", "abs_pm").toPandas()
    duck.register("active_roster", roster)
    got = rows_of(coverage.freeway_neighbours(spark, odd_dir))
    assert got
    wanted = duck.sql(coverage.FREEWAY_NEIGHBOURS_SQL.replace("freeway_id AS freeway", "CAST(freeway_id AS INT) AS freeway"))
    assert_same_rows(got, rows_of_sql(duck, wanted.sql_query()))
