"""Settling documents that the store holds in several revisions.

Replicated stores keep conflicting revisions of a document, and a sync leaves such documents
alone.  Here one row per id wins, the one that the store itself would show, and the winners
become a clean store for syncs to merge into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.plans.sync import open_store
from milepost.session import work_dir
from milepost.sinks.document_store import LAYER_OPTIONS, DocumentStore
from milepost.sources.store import body_digest, parse_document
from milepost.sources.tables import read_table

_REVISION = r"(?s)\A([0-9]+)-(.*)\z"


def ranked_rows(stored: DataFrame) -> DataFrame:
    """``stored (doc_id, body)`` with ``rev``, its ``rank`` among revisions, and why a row does not count.

    ``reason`` is null for rows that count, else ``malformed`` (not a JSON object), ``id_mismatch``
    or ``bad_revision`` (``_rev`` is not text of the form ``NUMBER-REST``).
    """
    doc = F.col("doc")

    def text(key: str):
        return F.when(F.schema_of_variant(doc[key]) == "STRING", F.try_variant_get(doc[key], "$", "string"))

    number = F.ltrim(F.regexp_extract("rev", _REVISION, 1), F.lit("0"))
    reason = (F.when(doc.isNull(), "malformed")
              .when(~text("_id").eqNullSafe(F.col("doc_id")), "id_mismatch")
              .when(~F.coalesce(F.col("rev").rlike(_REVISION), F.lit(False)), "bad_revision"))
    return (stored.select("doc_id", "body", parse_document(F.col("body")).alias("doc")).withColumn("rev", text("_rev"))
            # Numbers of any length compare by their length first.
            .select("doc_id", "body", body_digest(F.col("body")).alias("digest"), "rev", reason.alias("reason"),
                    F.struct(F.length(number).alias("length"), number.alias("number"),
                             F.regexp_extract("rev", _REVISION, 2).alias("rest")).alias("rank")))


def winning_rows(ranked: DataFrame) -> DataFrame:
    """``(doc_id, rev, revisions, body)``: per id the row with the highest revision, then the greatest body.

    Winners are chosen before the shuffle too, and revisions are counted without bodies, so an id
    with very many rows costs no more than others.
    """
    counted = ranked.filter("reason is null")
    best = counted.groupBy("doc_id").agg(F.max(F.struct("rank", "body", "rev")).alias("best"))
    revisions = (counted.select("doc_id", "rev").distinct()
                 .groupBy("doc_id").agg(F.count(F.lit(1)).alias("revisions")))
    return best.join(revisions, "doc_id").select("doc_id", "best.rev", "revisions", "best.body")


def settle(store: DocumentStore, stored: DataFrame) -> DataFrame:
    """Begin ``store`` with the winners among the rows ``stored``, and return them.

    Losing rows are kept in ``losing`` next to the winners, rows that do not count in ``quarantine``
    with their reason, each distinct row once.  The store must not have been written before.
    """
    spark, folder = store.spark, store.new_folder()
    ranked_rows(stored).write.mode("errorifexists").parquet(f"{folder}/read")
    ranked = spark.read.parquet(f"{folder}/read")
    (winning_rows(ranked).sortWithinPartitions("doc_id")
     .write.options(**LAYER_OPTIONS).mode("errorifexists").parquet(f"{folder}/documents"))
    winners = spark.read.parquet(f"{folder}/documents")
    won = winners.select("doc_id", body_digest(F.col("body")).alias("digest"))
    (ranked.filter("reason is null").join(won, ["doc_id", "digest"], "left_anti")
     .select("doc_id", "rev", "body").distinct().write.mode("errorifexists").parquet(f"{folder}/losing"))
    (ranked.filter("reason is not null").select("doc_id", "body", "reason").distinct()
     .write.mode("errorifexists").parquet(f"{folder}/quarantine"))
    store.begin(f"{folder}/documents")
    return winners.select("doc_id", "rev", "revisions", "body")


def resolve_conflicts(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """One document per id of the exported store and its conflicting revisions, as a new store.

    Later syncs with the same ``store_root`` merge into it.
    """
    store = open_store(spark, tables_dir, store_root or work_dir(spark, "resolve_conflicts"))
    return settle(store, store.read().unionByName(read_table(spark, tables_dir, "tracking_conflicts")))
