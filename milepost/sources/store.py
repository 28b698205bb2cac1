"""Reading and validating the exported document store.

Stored documents are schemaless, so a body is parsed into
``map<string, variant>``: top-level keys stay keys, and every value keeps its
own JSON type (objects, arrays, strings, numbers with their full precision,
null).  No schema is inferred, so a field that is an array in one year and a
string in another survives untouched.

Each distinct stored row gets a status, the first that applies:

* ``malformed``   -- the body is not a JSON object;
* ``id_mismatch`` -- its ``_id`` is missing, not a string, or differs from ``doc_id``;
* ``bad_year``    -- a key of exactly four digits holds something other than an object;
* ``conflict``    -- another distinct row has the same ``doc_id``;
* ``ok``          -- everything else, design documents included.

Only ``ok`` rows take part in a merge; the others are quarantined with their
status and written back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parsed form of a stored document.
DOCUMENT_TYPE = "map<string,variant>"
# Parsed form of one year object.
YEAR_OBJECT_TYPE = "map<string,variant>"
# A key that names a year: exactly four ASCII digits (\z: no trailing newline).
YEAR_KEY_REGEX = r"^[0-9]{4}\z"
# Keys every document has besides its years.
RESERVED_KEYS = ("_id", "_rev")

STATUSES = ("malformed", "id_mismatch", "bad_year", "conflict", "ok")


def is_year_key(key: Column) -> Column:
    return key.rlike(YEAR_KEY_REGEX)


def parse_document(body: Column) -> Column:
    """Body text as ``map<string, variant>``; null when it is not one JSON object.

    The body is read as the only element of a list, so text before or after the
    object makes it invalid.  An object that repeats a key has no single meaning
    and is invalid too.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    read = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{DOCUMENT_TYPE}>", options)
    # Spark reads the text again wherever ``read`` stands in a condition and its result; a lambda's argument is there once.
    docs = F.transform(F.array(read), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))))
    return F.get(F.transform(docs, lambda doc: F.when(
        F.size(F.array_distinct(F.map_keys(doc))) == F.size(doc), doc)), F.lit(0))


def has_inexact_numbers(body: Column) -> Column:
    """Whether a document holds a number that a parsed value cannot keep exactly.

    Those have more than 38 digits or an exponent of three digits or more.
    """
    # Strings are only taken out of the few documents that have the like of such a number anywhere.
    possible = body.rlike(r"[:,\[]\s*+-?(?:[0-9.]{39,}|[0-9.]++[eE][+-]?[0-9]{3,})")
    numbers = F.regexp_replace(body, r'"(?:[^"\\]|\\.)*+"', "")
    return possible & numbers.rlike(r"[0-9.]{39,}|[eE][+-]?[0-9]{3,}")


def is_object(value: Column) -> Column:
    """Whether a parsed value is a JSON object; what it holds is not read."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def year_object(value: Column) -> Column:
    """A stored year value as ``map<string, variant>``; null unless it is a JSON object."""
    return F.try_variant_get(value, "$", YEAR_OBJECT_TYPE)


def distinct_rows(store: DataFrame) -> DataFrame:
    """Exact repeated rows once.  The partial aggregate drops copies map-side."""
    return store.select("doc_id", "body").distinct()


def body_digest(body: Column) -> Column:
    """SHA-256 of a stored body; rows are told apart by it instead of by the whole text."""
    return F.sha2(body, 256)


def digest_index(store: DataFrame, digest: Column | None = None) -> DataFrame:
    """``(doc_id, digest, copies)``: one narrow row per distinct stored row."""
    digest = body_digest(F.col("body")) if digest is None else digest
    digests = store.select("doc_id", digest.alias("digest")).distinct()
    copies = digests.groupBy("doc_id").agg(F.count(F.lit(1)).alias("copies"))
    return digests.join(copies, "doc_id")


def digest_rows(store: DataFrame, digest: Column | None = None) -> DataFrame:
    """Distinct stored rows ``(doc_id, digest, body)``, one per id and body digest.

    The rows are hash-partitioned on ``(doc_id, digest)`` first, which later
    joins on the same keys reuse, so the bodies are shuffled and sorted once.
    (Dropping copies before the shuffle would sort the bodies of each file as
    well, many times the size of the file.)  Two different bodies with one
    SHA-256 digest would count as one row.
    """
    digest = body_digest(F.col("body")) if digest is None else digest
    return (store.select("doc_id", digest.alias("digest"), "body").repartition("doc_id", "digest")
            .groupBy("doc_id", "digest").agg(F.any_value("body").alias("body")))


def document_status(doc: Column, doc_id: Column, copies: Column) -> Column:
    """Status of a stored row from its parsed body, its id and its id's distinct-row count."""
    id_value = doc["_id"]
    id_ok = (F.schema_of_variant(id_value) == "STRING") & (F.variant_get(id_value, "$", "string") == doc_id)
    bad_year = F.exists(
        F.map_entries(doc),
        lambda e: is_year_key(e["key"]) & ~is_object(e["value"]))
    return (F.when(doc.isNull(), F.lit("malformed"))
            .when(id_value.isNull() | ~F.coalesce(id_ok, F.lit(False)), F.lit("id_mismatch"))
            .when(bad_year, F.lit("bad_year"))
            .when(copies > 1, F.lit("conflict"))
            .otherwise(F.lit("ok")))


def rows_with_copies(store: DataFrame, digest: Column | None = None) -> DataFrame:
    """Distinct stored rows ``(doc_id, digest, body, copies)``, not parsed.

    The copy counts travel on the narrow digest table and meet the bodies
    on ``(doc_id, digest)``, the bodies' own partitioning.
    """
    return digest_rows(store, digest).join(digest_index(store, digest), ["doc_id", "digest"])


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that filters on it, or on columns made from it, do not compute again.

    A filter moves below the columns it needs, and takes their expressions with it, but
    not below an ``explode``.
    """
    return rows.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def classify_rows(rows: DataFrame) -> DataFrame:
    """Parse rows ``(doc_id, body, copies, ...)`` and add ``doc``, ``status``, ``rev``, ``years``, ``others``."""
    parsed = computed_once(rows, "doc", parse_document(F.col("body")))
    doc = F.col("doc")
    keys = F.array_sort(F.map_keys(doc))
    return computed_once(parsed, "status", document_status(doc, F.col("doc_id"), F.col("copies"))).select(
        "*",
        F.try_variant_get(doc["_rev"], "$", "string").alias("rev"),
        F.filter(keys, is_year_key).alias("years"),
        F.filter(keys, lambda k: ~is_year_key(k) & ~k.isin(*RESERVED_KEYS)).alias("others"),
    )


def classify_documents(store: DataFrame) -> DataFrame:
    """Distinct stored rows with ``doc``, ``status``, ``rev``, ``years`` and ``others``."""
    return classify_rows(rows_with_copies(store)).select(
        "doc_id", "body", "doc", "status", "rev", "years", "others")


def valid_documents(classified: DataFrame) -> DataFrame:
    """The ``ok`` rows, one per doc_id."""
    return classified.filter(F.col("status") == "ok")


def document_range(store: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct stored rows with ``start <= doc_id <= end`` (code point order), whatever their validity."""
    rows = store.filter((F.col("doc_id") >= F.lit(start)) & (F.col("doc_id") <= F.lit(end)))
    return distinct_rows(rows)
