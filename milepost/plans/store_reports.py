"""Reports over the exported document store alone."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.functions.columns import fits_exactly, fits_type, json_type, plain_json
from milepost.session import work_dir
from milepost.sinks.document_store import DocumentStore
from milepost.sources.store import (
    classify_documents,
    document_range,
    is_object,
    is_year_key,
    parse_document,
    rows_with_copies,
    valid_documents,
    year_object,
)
from milepost.sources.tables import read_store, read_table, table_path

# Default id range of a range scan: the seven-digit ids starting with 10.
DEFAULT_RANGE = ("1000000", "1099999")

# Fields of a stored history record and their types.
STORED_FIELDS = {
    "name": "string", "cal_pm": "string", "abs_pm": "double", "latitude_4269": "string", "longitude_4269": "string",
    "lanes": "int", "segment_length": "string", "freeway": "int", "direction": "string", "vdstype": "string",
    "district": "int", "versions": "array<string>",
    "geojson": "struct<type:string,crs:struct<type:string,properties:struct<name:string>>,coordinates:array<double>>",
}


def read_documents(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Validate every distinct stored row and list its revision, year keys and other keys.

    The classified rows are written once to a new folder of the shared work
    area; rows that are not ``ok`` are quarantined with their status to
    ``quarantine`` (by default next to them), and the report is read back
    from the written rows, so the store is parsed once.
    """
    classified = classify_documents(read_store(spark, tables_dir))
    root = work_dir(spark, "read_documents")
    doubtful = F.when(F.col("status") != "ok", F.col("body"))
    (classified.select("doc_id", doubtful.alias("body"), "status", "rev", "years", "others")
     .write.mode("errorifexists").parquet(root + "/classified"))
    written = spark.read.parquet(root + "/classified")
    (written.filter(F.col("status") != "ok").select("doc_id", "body", "status")
     .write.mode("errorifexists").parquet(quarantine or root + "/quarantine"))
    return written.select("doc_id", "status", "rev", "years", "others")


def history_in_store(store: DataFrame, wanted: Iterable[str] = tuple(STORED_FIELDS)) -> DataFrame:
    """History records held by valid stored documents, as flat rows with the ``wanted`` fields.

    A field that is missing or of another JSON type is null; the others stay.  A record with
    just the expected fields is read at once, others field by field.
    """
    kinds = {name: STORED_FIELDS[name] for name in wanted}
    years = (valid_documents(classify_documents(store)).select("doc_id", F.explode("doc").alias("key", "value"))
             .filter(is_year_key(F.col("key"))))
    records = F.try_variant_get("value", "$.properties", "array<variant>")
    rows = (years.select("doc_id", F.col("key").cast("int").alias("year"), F.explode(records).alias("record"))
            .filter(is_object(F.col("record"))))
    expected, read = (", ".join(f"{name} {kind}" for name, kind in of.items()) for of in (STORED_FIELDS, kinds))

    def field(name: str, kind: str):
        value = F.try_variant_get("record", f"$.{name}", "variant")
        return F.when(fits_type(value, StructType.fromDDL(f"v {kind}")[0].dataType), F.try_variant_get(value, "$", kind))

    fields = (F.when(fits_exactly(F.col("record"), StructType.fromDDL(expected)), F.try_variant_get("record", "$", f"struct<{read}>"))
              .otherwise(F.struct(*(field(name, kind).alias(name) for name, kind in kinds.items()))))
    return rows.select("doc_id", "year", fields.alias("fields")).select("doc_id", "year", "fields.*")


def stored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history records that the exported store holds."""
    return history_in_store(read_store(spark, tables_dir))


def scan_document_range(spark: SparkSession, tables_dir: str, start: str = DEFAULT_RANGE[0],
                        end: str = DEFAULT_RANGE[1]) -> DataFrame:
    """Whole stored rows with ``start <= doc_id <= end``; the filter reaches the Parquet scan."""
    return document_range(read_store(spark, tables_dir), start, end)


def documents_of(store: DocumentStore, ids: DataFrame) -> DataFrame:
    """Distinct rows ``(doc_id, body)`` of the ids in ``ids (doc_id)``, with a null body for an id without any."""
    wanted = ids.select("doc_id").filter("doc_id is not null").distinct()
    return wanted.join(store.read_ids(wanted).distinct(), "doc_id", "left")


def fetch_documents(spark: SparkSession, tables_dir: str, ids: DataFrame | None = None,
                    store_root: str | None = None) -> DataFrame:
    """Stored documents of a table of ids, by default those with conflicting revisions.

    The store is first brought in order of its ids, unless it is already, so that a lookup
    of a few ids reads a small part of it.
    """
    root = store_root or work_dir(spark, "fetch_documents")
    store = DocumentStore(spark, root, exported=table_path(tables_dir, "tracking_docs"))
    if store.is_exported:
        store.compact()
    return documents_of(store, read_table(spark, tables_dir, "tracking_conflicts") if ids is None else ids)


def field_types(store: DataFrame) -> DataFrame:
    """Census of keys inside stored year objects and their JSON types.

    Fields and types are counted inside each document, so what is shuffled are partial
    counts of each field and type.
    """
    years = F.filter(F.map_entries("doc"), lambda entry: is_year_key(entry["key"]))
    fields = F.flatten(F.transform(years, lambda entry: F.transform(
        F.map_entries(year_object(entry["value"])), lambda f: F.struct(f["key"].alias("field"), json_type(f["value"]).alias("json_type")))))
    held = valid_documents(classify_documents(store)).select(fields.alias("fields"))
    counted = held.select("fields", F.explode(F.array_distinct("fields")).alias("one")).select(
        "one.*", F.size(F.filter("fields", lambda f: f == F.col("one"))).alias("n"))
    return counted.groupBy("field", "json_type").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("documents"))


def store_field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which keys other jobs wrote inside year objects, and with which JSON types."""
    return field_types(read_store(spark, tables_dir))


def conflicting_rows(stored: DataFrame) -> DataFrame:
    """Distinct rows ``(doc_id, body)`` of ids that have several, as ``doc_id``, ``rev`` and ``years`` by JSON value.

    ``years`` is null where the body is not a JSON object.
    """
    doc = parse_document(F.col("body"))
    years = F.map_entries(F.map_filter("doc", lambda key, _: is_year_key(key)))
    return (rows_with_copies(stored).filter(F.col("copies") > 1).select("doc_id", doc.alias("doc"))
            .select("doc_id", F.try_variant_get(F.col("doc")["_rev"], "$", "string").alias("rev"),
                    F.transform(years, lambda y: F.struct(y["key"].alias("year"),
                                                          F.sha2(plain_json(y["value"]), 256).alias("value")))
                    .alias("years")))


def disputed_years(rows: DataFrame) -> DataFrame:
    """``(doc_id, disputed)``: years that some of an id's bodies lack or hold with another value.

    Every body adds an entry with an empty year, so their number comes from the same aggregation.
    """
    body = F.array(F.struct(F.lit("").alias("year"), F.lit("").alias("value")))
    held = (rows.filter("years is not null").select("doc_id", F.explode(F.concat(body, "years")).alias("held"))
            .groupBy("doc_id", "held.year")
            .agg(F.count(F.lit(1)).alias("n"), (F.min("held.value") != F.max("held.value")).alias("differ")))
    by_id = held.groupBy("doc_id").agg(F.max(F.when(F.col("year") == "", F.col("n"))).alias("bodies"),
                                       F.array_sort(F.collect_list(F.struct("year", "n", "differ"))).alias("held"))
    disputed = F.filter("held", lambda y: y["differ"] | (y["n"] < F.col("bodies")))
    return by_id.select("doc_id", F.transform(disputed, lambda y: y["year"]).alias("disputed"))


def store_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row of the ids that have several, with its revision and the years they disagree on.

    Rows come from the exported store and from its other current revisions.
    They are parsed once and written to the shared work area, without bodies.
    """
    both = read_store(spark, tables_dir).unionByName(read_table(spark, tables_dir, "tracking_conflicts"))
    path = work_dir(spark, "store_conflicts")
    conflicting_rows(both).write.mode("errorifexists").parquet(path)
    rows = spark.read.parquet(path)
    return (rows.join(disputed_years(rows), "doc_id", "left")
            .select("doc_id", "rev", F.coalesce("disputed", F.array().cast("array<string>")).alias("years")))


# Relational form of the default range scan, for DuckDB over the store table.
SCAN_DOCUMENT_RANGE_SQL = f"""
SELECT DISTINCT doc_id, body FROM tracking_docs
WHERE doc_id >= '{DEFAULT_RANGE[0]}' AND doc_id <= '{DEFAULT_RANGE[1]}'
"""
