"""An archive of attribute values that a sync overwrites.

The source versions lanes and segment lengths only.  Names, postmiles, positions and the like
are known with their latest values, which a full sync writes into the records of every year.
What the store held before is saved here first.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.columns import plain_decimal
from milepost.plans.documents import json_ready
from milepost.plans.history import build_history
from milepost.plans.store_reports import history_in_store
from milepost.session import work_dir
from milepost.sinks.snapshots import new_snapshot_path, newest_pointer, write_pointer
from milepost.sources.tables import load_tables, read_store

# Fields of a history record whose earlier values the source does not keep.
LATEST_ONLY = ("name", "cal_pm", "abs_pm", "latitude_4269", "longitude_4269", "freeway", "direction", "vdstype", "district")


def _comparable(name: str) -> Column:
    """A field as text that equal values share; adding zero gives -0.0 the text of 0.0."""
    return (F.col(name) + F.lit(0.0)).cast("string") if name == "abs_pm" else json_ready(name).cast("string")


def _plain(value: Column) -> Column:
    """The text of ``_comparable`` as it is reported."""
    return F.when(F.col("field") == "abs_pm", plain_decimal(value.cast("double"))).otherwise(value)


def _held_values(history: DataFrame, fresh: bool) -> DataFrame:
    """``(doc_id, fresh, year)`` and the fields as text, per record."""
    return history.filter("year is not null").select(
        "doc_id", F.lit(fresh).alias("fresh"), "year", *(_comparable(name).alias(name) for name in LATEST_ONLY))


def overwritten_values(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Values in ``stored`` history records that no ``fresh`` record of their document and year has.

    Returns ``(doc_id, field, value, years, replaced_by)``: the years in which the value is lost and
    the document's fresh values of the field, both ascending.  Years without fresh records are left
    out, as a sync keeps them.

    Most records of a document differ in their year only, so they are first reduced to distinct
    values with their years.  What one task gathers is at most those of one document.
    """
    def side(of_fresh: bool) -> Column:
        return F.collect_list(F.when(F.col("fresh") == F.lit(of_fresh), F.struct("years", *LATEST_ONLY)))

    def values_of(records: str, name: str) -> Column:
        return F.transform(records, lambda r: F.struct(r[name].alias("value"), r["years"].alias("years")))

    def years_with(records: str, value: Column) -> Column:
        return F.flatten(F.transform(F.filter(records, lambda r: r["value"] == value), lambda r: r["years"]))

    documents = (_held_values(stored, False).unionByName(_held_values(fresh, True))
                 .groupBy("doc_id", "fresh", *LATEST_ONLY).agg(F.collect_set("year").alias("years"))
                 .groupBy("doc_id").agg(side(False).alias("old"), side(True).alias("new"))
                 .filter((F.size("old") > 0) & (F.size("new") > 0)))
    # A field with a single value on both sides loses none.
    fields = F.array(*(F.when(F.size(F.array_distinct(F.concat(f"old.{name}", f"new.{name}"))) > 1, F.struct(
        F.lit(name).alias("field"), values_of("old", name).alias("old"), values_of("new", name).alias("new")))
        for name in LATEST_ONLY))
    texts = (documents.select("doc_id", F.explode(F.array_compact(fields)).alias("of")).select("doc_id", "of.*")
             .select("*", F.explode(F.array_distinct("old.value")).alias("text")).filter("text is not null"))
    replaced = F.array_intersect(years_with("old", F.col("text")), F.flatten("new.years"))
    lost = texts.withColumn("years", F.array_sort(F.array_except(replaced, years_with("new", F.col("text")))))
    replaced_by = F.array_distinct(F.filter("new.value", lambda value: value.isNotNull()))
    return lost.filter(F.size("years") > 0).select(
        "doc_id", "field", _plain(F.col("text")).alias("value"), "years",
        F.array_sort(F.transform(replaced_by, _plain)).alias("replaced_by"))


def read_archive(spark: SparkSession, root: str) -> DataFrame | None:
    """``(doc_id, field, value, year, replaced_by)`` of everything archived under ``root``, or None."""
    folders = json.loads(newest_pointer(spark, root)[1] or "[]")
    return spark.read.parquet(*folders) if folders else None


def add_to_archive(lost: DataFrame, root: str) -> None:
    """Add the rows of ``overwritten_values`` to the archive, one per year, but for those that it has.

    Each run with something new adds a folder; earlier ones stay as they are.
    """
    spark = lost.sparkSession
    number, pointer = newest_pointer(spark, root)
    rows = lost.select("doc_id", "field", "value", F.explode("years").alias("year"), "replaced_by")
    archived = read_archive(spark, root)
    if archived is not None:
        rows = rows.join(archived, ["doc_id", "field", "value", "year"], "left_anti")
    folder = new_snapshot_path(root)
    rows.write.mode("errorifexists").parquet(folder)
    if not spark.read.parquet(folder).isEmpty():
        write_pointer(spark, root, json.dumps([*json.loads(pointer or "[]"), folder]), after=number)


def attribute_archive(spark: SparkSession, tables_dir: str, archive_root: str | None = None) -> DataFrame:
    """Archive the attribute values that a full sync is about to overwrite, and return them."""
    root = archive_root or work_dir(spark, "attribute_archive")
    fresh = build_history(load_tables(spark, tables_dir)).withColumn("doc_id", F.col("id").cast("string"))
    found = f"{new_snapshot_path(root)}-found"
    (overwritten_values(history_in_store(read_store(spark, tables_dir), LATEST_ONLY), fresh)
     .write.mode("errorifexists").parquet(found))
    lost = spark.read.parquet(found)
    add_to_archive(lost, root)
    return lost
