"""Plan checks: filters reach the scans, columns are pruned, no Python in the hot path."""

from __future__ import annotations

from milepost.operators.scope import Scope
from milepost.plans import history, quality
from milepost.sources.tables import load_tables, read_store
from milepost.sources.store import document_range


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_scope_reaches_the_snapshot_scan(spark, odd_dir):
    df = history.build_history(load_tables(spark, odd_dir), Scope.of(years=2014))
    text = plan_text(df)
    assert "GreaterThanOrEqual(version,2014-01-01)" in text


def test_year_list_reaches_the_snapshot_scan(spark, odd_dir):
    df = history.build_history(load_tables(spark, odd_dir), Scope.of(years=[2012]))
    assert "LessThan(version,2013-01-01)" in plan_text(df)


def test_detector_scope_reaches_every_scan(spark, odd_dir):
    df = history.build_history(load_tables(spark, odd_dir), Scope.of(detector_id=1000))
    text = plan_text(df)
    assert "EqualTo(id,1000)" in text and "EqualTo(vds_id,1000)" in text


def test_range_scan_pushes_the_key_range(spark, odd_dir):
    text = plan_text(document_range(read_store(spark, odd_dir), "1000000", "1099999"))
    assert "GreaterThanOrEqual(doc_id,1000000)" in text and "LessThanOrEqual(doc_id,1099999)" in text


def test_postmile_report_reads_two_columns(spark, odd_dir):
    text = plan_text(quality.postmile_numeric_report(spark, odd_dir))
    assert "ReadSchema: struct<id:bigint,cal_pm:string>" in text


def formatted_plan(spark, df) -> str:
    # Cached tables from other tests would replace parts of the plan.
    spark.catalog.clearCache()
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def exchange_inputs(text: str) -> list[str]:
    """The ``Input`` line of every Exchange node of a formatted plan."""
    blocks = text.split("\n\n")
    return [b for b in blocks if b.lstrip().startswith("(") and ") Exchange" in b.split("\n")[0]]


def test_history_shuffles_detector_rows_once(spark, odd_dir):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = formatted_plan(spark, history.build_history(load_tables(spark, odd_dir)))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    inputs = [b.split("Input")[1].split("\n")[0] for b in exchange_inputs(text)]
    assert len([i for i in inputs if "name#" in i]) == 1
    assert text.count("vds_versioned.parquet") == 1
