"""Find benchmark items inside documents with SimHash fingerprints of item-sized windows.

1. Where a document has a five-word shingle of some item, the window that an
   occurrence of the item would fill there is laid out.  A window without such a
   shingle has similarity 0 to every item and needs no fingerprint.
2. A window's 64-bit SimHash is compared with those of the items of its length.
   Fingerprints within ``RADIUS`` bits agree in at least one of ``RADIUS + 1``
   blocks of bits, so a join on blocks finds all of them.
3. Candidates are decided by the exact similarity of their shingles, each with
   its number of occurrences as weight: shared weight over total weight.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.storage import read_columns, stored, with_row_keys

SHINGLE_WORDS = 5
SIMILARITY = 0.75
FINGERPRINT_BITS = 64
RADIUS = 20  # about one in 200 windows at the very threshold lies further from its item
BROADCAST_SHINGLES = 1_000_000  # about 50 MB; a larger benchmark is joined by shuffling
_SPACE = r"[\x20\x09-\x0D]+"


def text_words(text: Column) -> Column:
    """Lower-case words of a text; null for one without words."""
    trimmed = F.regexp_replace(F.lower(text), rf"^{_SPACE}|{_SPACE}$", "")
    return F.split(F.when(trimmed != "", trimmed), _SPACE)


def simhash(words: Column) -> Column:
    """64-bit SimHash of an array of words: bit by bit the majority of their hashes.

    Two bits are counted at a time, in the halves of one long.
    """
    hashes, half, total = F.transform(words, lambda w: F.xxhash64(w)), FINGERPRINT_BITS // 2, F.size(words)
    pair = F.lit(1 | 1 << half)
    result = F.lit(0).cast("long")
    for bit in range(half):
        bits = F.transform(hashes, lambda h: F.shiftrightunsigned(h, bit).bitwiseAND(pair))
        counts = F.aggregate(bits, F.lit(0).cast("long"), lambda n, x: n + x)
        for count, place in ((counts.bitwiseAND(F.lit((1 << half) - 1)), bit), (F.shiftrightunsigned(counts, half), bit + half)):
            mask = 1 << place if place < 63 else -(1 << 63)
            result = result.bitwiseOR(F.when(2 * count > total, F.lit(mask)).otherwise(F.lit(0)).cast("long"))
    return result


def _blocks(fingerprint: Column) -> Column:
    """The fingerprint cut into ``RADIUS + 1`` blocks, each with its number."""
    bounds = [FINGERPRINT_BITS * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.array(*(F.struct(F.lit(k).alias("number"), F.shiftrightunsigned(fingerprint, a)
                              .bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
                     for k, (a, b) in enumerate(zip(bounds, bounds[1:]))))


def _shingles(table: DataFrame, size: int, *keep: str) -> DataFrame:
    """One row for each run of ``size`` words: its position ``at`` and hash ``shingle``."""
    places = F.when(F.size("words") >= size, F.sequence(F.lit(0), F.size("words") - size))
    return (table.select("*", F.explode(places).alias("at"))
            .select(*keep, "at", F.xxhash64(*(F.col("words")[F.col("at") + k] for k in range(size))).alias("shingle")))


def _windows(documents: DataFrame, items: DataFrame) -> DataFrame | None:
    """Distinct ``(doc_id, start, length, window)`` where an item might lie; None without items."""
    found = None
    small = (items.agg(F.sum("length")).first()[0] or 0) <= BROADCAST_SHINGLES
    sizes = sorted(row[0] for row in items.select(F.least("length", F.lit(SHINGLE_WORDS))).distinct().collect())
    for size in sizes:  # one size, unless some items are shorter than a shingle
        wanted = items.filter(F.least("length", F.lit(SHINGLE_WORDS)) == size)
        wanted = _shingles(wanted, size, "length").select("shingle", "length", F.col("at").alias("offset")).distinct()
        begin = (F.col("at") - F.col("offset")).alias("begin")
        if small:
            places = _shingles(documents, size, "doc_id", "words").join(F.broadcast(wanted), "shingle")
            places = places.select("doc_id", "words", "length", begin)
        else:
            # Shingles are shuffled with a hash of their text; only texts that share one are fetched.
            hashed = documents.withColumn("text_hash", F.xxhash64("words"))
            places = (_shingles(hashed, size, "text_hash").join(wanted, "shingle")
                      .select("text_hash", "length", begin).distinct().join(hashed, "text_hash"))
        last = F.greatest(F.size("words") - F.col("length"), F.lit(0))
        here = (places.withColumn("start", F.greatest(F.least("begin", last), F.lit(0)))
                .select("doc_id", "start", "length",
                        F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ").alias("window")))
        found = here if found is None else found.union(here)
    return found.distinct() if found is not None else None


def _near(windows: DataFrame, items: DataFrame) -> DataFrame:
    """``(window, item)``: items of a window's length whose fingerprint is within ``RADIUS`` bits of its own."""
    def blocks(table: DataFrame, *keep) -> DataFrame:
        return table.select(*keep, "length", F.explode(_blocks(F.col("fingerprint"))).alias("block"))

    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS
    prints = windows.select("length", "fingerprint").distinct()  # many documents hold the same passage
    pairs = (blocks(prints, "fingerprint")
             .join(blocks(items.select("length", "fingerprint").distinct(), F.col("fingerprint").alias("item_fingerprint")),
                   ["length", "block"]).filter(near).select("length", "fingerprint", "item_fingerprint").distinct())
    theirs = items.select("item", "length", F.col("fingerprint").alias("item_fingerprint"))
    return (windows.select("window", "length", "fingerprint").distinct().join(pairs, ["length", "fingerprint"])
            .join(theirs, ["length", "item_fingerprint"]).select("window", "item"))


def _weights(table: DataFrame, *key: str) -> DataFrame:
    """Shingles of the rows of ``table``, each with its number of occurrences, as ``(*key, shingle, times)``."""
    size = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - size + 1),
                       lambda at: F.xxhash64(F.array_join(F.slice("words", at, size), " ")))
    return table.select(*key, F.explode(runs).alias("shingle")).groupBy(*key, "shingle").agg(F.count(F.lit(1)).alias("times"))


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Occurrences of ``benchmark (item_id, text)`` in ``documents (doc_id, text)``.

    Returns for each pair of document and item its best window: ``doc_id``,
    ``item_id``, ``similarity`` (0.75 or more) and ``start`` (number of words
    before it; the first of equally good windows).  Words are compared in lower
    case.  An item of fewer than five words is one shingle.  Null and empty texts
    on either side match nothing; items with equal texts are all reported.
    """
    named = stored(benchmark.select("item_id", text_words(F.col("text")).alias("words")).filter("words is not null")
                   .select("item_id", F.array_join("words", " ").alias("item")).distinct(), "items")
    items = named.select("item").distinct().withColumn("words", F.split("item", " ")).withColumn("length", F.size("words"))
    items = stored(items.withColumn("fingerprint", simhash(F.col("words"))), "item_texts")
    documents = documents.select(F.col("doc_id").cast("long"), text_words(F.col("text")).alias("words"))
    windows = _windows(documents, items)
    if windows is None:
        return documents.join(named, F.lit(False)).select(
            "doc_id", "item_id", F.lit(0.0).alias("similarity"), F.lit(0).alias("start"))
    windows = stored(windows, "places")
    texts = windows.select("window", "length").distinct().withColumn("words", F.split("window", " "))
    texts = stored(texts.withColumn("fingerprint", simhash(F.col("words"))), "windows")
    near = stored(_near(texts, items), "near")

    here = _weights(texts.join(near.select("window").distinct(), "window"), "window")
    there = _weights(items, "item").withColumnRenamed("times", "there")
    shared = (near.join(here, "window").join(there, ["item", "shingle"])
              .groupBy("window", "item").agg(F.sum(F.least("times", "there")).alias("shared")))
    count = lambda n: F.col(n) - F.least(F.col(n), F.lit(SHINGLE_WORDS)) + 1
    alike = (shared.join(texts.select("window", F.size("words").alias("own")), "window").join(items.select("item", "length"), "item")
             .select("window", "item", (F.col("shared") / (count("own") + count("length") - F.col("shared"))).alias("similarity"))
             .filter(F.col("similarity") >= SIMILARITY))
    best = F.struct("similarity", (-F.col("start")).alias("back"))
    return (windows.join(alike, "window").join(named, "item").groupBy("doc_id", "item_id").agg(F.max(best).alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("start")))


def find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in the whole ``documents`` table."""
    return find_benchmark_items(read_columns(spark, tables_dir, "documents", "doc_id", "text"),
                                read_columns(spark, tables_dir, "benchmark", "item_id", "text"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the rows that hold a benchmark item, with their columns unchanged."""
    rows, key = with_row_keys(documents, "documents")
    leaks = find_benchmark_items(rows.select(F.col(key).alias("doc_id"), "text"), benchmark)
    return rows.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*documents.columns)
