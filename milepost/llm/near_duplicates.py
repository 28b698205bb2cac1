"""Near duplicates by an inverted join over MinHash signature coordinates.

Two documents are linked when their sets of distinct five-word shingles have a
Jaccard similarity of at least 0.75.  The steps:

1. Every document gets a signature of ``COORDINATES`` minima over its whole
   set.  Documents with equal sets are one *text class* from here on.
2. A class is posted under each (coordinate, value) pair.  Similar classes agree
   in at least ``MATCHES`` coordinates (all but one in 3,000 of those at exactly
   0.75, and rarer above), so they meet in a list even if each class skips its
   ``MATCHES - 1`` longest lists: the prefix rule.  Lists of one class are
   skipped too.  This keeps passages that many documents share from joining them.
3. Each list has a hub, its smallest class, or a smaller one that this is close to.  Members that agree with the hub in
   ``NEAR_HUB`` coordinates join the hub's *group*; the rest of a list is matched
   against the list by counting collisions, and keeps pairs with ``MATCHES``.
4. Groups are compared on full shingle sets, in blocks of bounded size that all
   hold the group's first member.  Members linked to it are in one component and
   need no comparison with each other, so blocks meet only for the *loose* rest:
   a group of near copies costs time in proportion to its size.  Only one link per
   document leaves a block.
5. Links become connected components.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.components import connected_components
from milepost.llm.storage import read_columns, stored, with_row_keys
from milepost.llm.text_arrays import mix, shingle_sets, text_slices, words_of

COORDINATES = 32
MATCHES = 15
NEAR_HUB = 7
BLOCK_CLASSES = 512
BLOCK_SHINGLES = 1 << 19
COLUMNS_AT_ONCE = 2048
TEXT_SLOTS = 1 << 20

_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))
_STEPS = mix(_SEEDS) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each coordinate's hash over a set.

    All 64 bits are kept: with fewer, lists of a large corpus fill up with chance meetings.
    """
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 8192):
        part = shingles[at:at + 8192, None]
        least = np.minimum(least, ((part ^ _SEEDS) * _STEPS).min(axis=0))
    return least.view(np.int64)


def set_digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketches(batches):
    for batch in batches:
        digests, sizes, marks = [], [], []
        for data, offsets in text_slices(batch.column(1)):
            for shingles in shingle_sets(words_of(data, offsets)):
                sizes.append(len(shingles))
                digests.append(set_digest(shingles) if len(shingles) else None)
                marks.append(signature(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(marks, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "digest", "marks"])


def _with_sets(batches):
    """Add each text's shingle set, for rows whose text has the wanted digest."""
    for batch in batches:
        hubs, nodes, wanted = (batch.column(i).to_pylist() for i in range(3))
        keep, sets, at = [], [], 0
        for data, offsets in text_slices(batch.column(3)):
            for shingles in shingle_sets(words_of(data, offsets)):
                if set_digest(shingles) == wanted[at]:
                    keep.append(at)
                    sets.append(shingles.tobytes())
                at += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([hubs[i] for i in keep], pa.int64()), pa.array([nodes[i] for i in keep], pa.int64()),
             pa.array(sets, pa.binary())], ["hub", "node", "shingles"])


def linked(sets: list[np.ndarray], chosen: np.ndarray | None = None) -> np.ndarray:
    """Square matrix telling which pairs of sets have 100 * |a & b| >= 75 * |a | b|.

    With a mask ``chosen``, only pairs with a chosen set are compared.
    """
    chosen = np.ones(len(sets), bool) if chosen is None else chosen
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((int(chosen.sum()), len(sets)), np.float32)
    for low in range(0, int((times > 1).sum()), COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [low, low + COLUMNS_AT_ONCE])
        has = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has[chosen] @ has.T
    links = np.zeros((len(sets), len(sets)), bool)
    links[chosen] = [100 * row >= 75 * (size + sizes - row) for row, size in zip(common.astype(np.int32), sizes[chosen])]
    return links | links.T


def spanning_links(links: np.ndarray) -> list[tuple[int, int]]:
    """For each component of a link matrix, a star around its first member."""
    pairs, left = [], np.ones(len(links), bool)
    for seed in range(len(links)):
        if not left[seed]:
            continue
        reached = edge = np.arange(len(links)) == seed
        while edge.any():
            edge = links[edge].any(axis=0) & ~reached
            reached = reached | edge
        left &= ~reached
        pairs += [(seed, int(i)) for i in np.flatnonzero(reached) if i != seed]
    return pairs


def _link_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Links of one block; those of the smallest node's component all start at that node."""
    rows = rows.sort_values(["node", "compare"], ascending=[True, False]).drop_duplicates("node")
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    nodes = rows["node"].to_numpy()
    pairs = spanning_links(linked(sets, rows["compare"].to_numpy(bool))) if len(sets) > 1 else []
    return pd.DataFrame({"hub": rows["hub"].iloc[0], "a": [nodes[i] for i, _ in pairs], "b": [nodes[j] for _, j in pairs]},
                        dtype="int64")


def _agreeing(a: str, b: str):
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """``(hub, node)``: groups such that every pair in reach of the threshold shares one."""
    posted = classes.select("node", F.posexplode("marks").alias("place", "value"))
    # Lists are stored before they are joined, so that Spark can split the tasks of very long ones.
    lists = stored(posted.groupBy("place", "value").agg(F.count(F.lit(1)).alias("length")).filter("length > 1"), "lengths")
    # A class's own lists, shortest first; lists that hold it alone come before them.
    own = (posted.join(lists, ["place", "value"]).groupBy("node")
           .agg(F.sort_array(F.collect_list(F.struct("length", "place", "value"))).alias("lists"))
           .withColumn("take", F.size("lists") - (MATCHES - 1)).filter("take > 0"))
    posted = stored(own.select("node", F.explode(F.slice("lists", F.lit(1), F.col("take"))).alias("at"))
                    .select("node", "at.place", "at.value"), "postings")

    lists = stored(posted.groupBy("place", "value").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n"))
                   .filter("n > 1").drop("n"), "lists")
    members = posted.join(lists, ["place", "value"])
    marks = stored(classes.join(posted.select("node").distinct(), "node").select("node", "marks"), "marks")
    hub_marks = marks.select(F.col("node").alias("hub"), F.col("marks").alias("hub_marks"))

    def with_agreement(pairs: DataFrame) -> DataFrame:
        return (pairs.select("hub", "node").distinct().join(marks, "node").join(hub_marks, "hub")
                .withColumn("agree", _agreeing("marks", "hub_marks")))

    # A hub that is itself close to a smaller hub passes its lists on to that one, and so on upwards.
    hubs = members.select(F.col("hub").alias("node")).distinct()
    up = stored(with_agreement(members.join(hubs, "node")).filter(F.col("agree") >= MATCHES)
                .groupBy("node").agg(F.min("hub").alias("up")), "hubs")
    top = up.select(F.col("node").alias("hub"), F.col("up").alias("top"))
    for _ in range(3):
        top = (top.join(up.withColumnRenamed("node", "top"), "top")
               .select("hub", F.col("up").alias("top")))
    members = members.join(top, "hub").drop("hub").withColumnRenamed("top", "hub")
    near = with_agreement(members).select("hub", "node", "marks", "agree")
    near = stored(near, "near_hubs")
    groups = near.filter(F.col("agree") >= NEAR_HUB).select("hub", "node")

    # Those far from the hub can still match one another, or members at some distance from it.
    apart = members.join(near, ["hub", "node"]).filter(F.col("agree") < COORDINATES - (MATCHES - NEAR_HUB))
    far = (apart.filter(F.col("agree") < NEAR_HUB)
           .select("place", "value", F.col("node").alias("hub"), F.col("marks").alias("hub_marks")))
    pairs = (far.join(apart.drop("hub"), ["place", "value"])
             .filter((F.col("hub") != F.col("node")) & (_agreeing("marks", "hub_marks") >= MATCHES))
             .select("hub", "node").distinct())
    return groups.union(pairs).union(pairs.select("hub", F.col("hub").alias("node"))).distinct()


def _blocks_needed(members, shingles):
    return F.ceil(F.greatest(members / BLOCK_CLASSES, shingles / BLOCK_SHINGLES)).cast("int")


def _confirmed_links(documents: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between classes, decided on the full shingle sets of each group."""
    groups = stored(groups.join(classes.select("node", "doc_id", "digest", "n_shingles"), "node"), "groups")
    sizes = stored(groups.groupBy("hub")
                   .agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("total"), F.min("node").alias("first"))
                   .filter("members > 1")
                   .select("hub", "first", _blocks_needed(F.col("members"), F.col("total")).alias("blocks")), "group_sizes")
    wanted = groups.join(sizes.select("hub"), "hub").select("hub", "node", "digest", "doc_id")
    # Most documents are in no group.  At most TEXT_SLOTS rows sort them out before texts are shuffled.
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(TEXT_SLOTS))
    slots = wanted.select(slot.alias("slot")).distinct()
    texts = (documents.withColumn("slot", slot).join(F.broadcast(slots), "slot", "left_semi").select("doc_id", "text"))
    sets = stored(wanted.join(texts, "doc_id").select("hub", "node", "digest", "text")
                  .mapInArrow(_with_sets, "hub long, node long, shingles binary"), "sets")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)

    # The first member is in every block of its group.
    blocks = (sets.join(sizes, "hub")
              .select("hub", "node", "shingles", F.lit(True).alias("compare"),
                      F.explode(F.when(F.col("node") == F.col("first"), every_block).otherwise(F.array(block))).alias("block")))
    links = stored(blocks.groupBy("hub", "block").applyInPandas(_link_block, "hub long, a long, b long"), "block_links")

    # In groups of several blocks, members without a way to the first one can be linked to any other block.
    several = sizes.filter("blocks > 1")
    settled = links.join(several, (links["hub"] == several["hub"]) & (F.col("a") == F.col("first"))).select(
        links["hub"], F.col("b").alias("node"))
    loose = stored(groups.join(several, "hub").filter("node != first").join(settled, ["hub", "node"], "left_anti")
                   .select("hub", "node", "n_shingles"), "loose")
    parts = (loose.groupBy("hub").agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("total"))
             .select("hub", _blocks_needed(F.col("members"), F.col("total")).alias("parts")))
    left = (sets.join(several.join(parts, "hub"), "hub")
            .join(loose.select("hub", "node", F.lit(True).alias("loose")), ["hub", "node"], "left"))
    part = F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts")).cast("int")
    compared = left.filter("loose").select("hub", "node", "shingles", F.lit(True).alias("compare"),
                                           part.alias("part"), F.explode(every_block).alias("block"))
    others = left.select("hub", "node", "shingles", F.lit(False).alias("compare"),
                         F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), block.alias("block"))
    across = (compared.unionByName(others).groupBy("hub", "part", "block")
              .applyInPandas(_link_block, "hub long, a long, b long"))
    return links.union(across).select("a", "b")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Link near duplicates among ``documents (doc_id, text)``.

    Returns per row of ``documents``: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (the smallest doc_id it can reach over links, its own
    included) and ``kept`` (doc_id = component_id).  Null and empty texts are
    linked with nothing.  Rows without a doc_id take no part and have a null
    component and ``kept`` true.  Rows that repeat a doc_id are linked by their
    own texts; each has the component of its text.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(documents.mapInArrow(
        _sketches, "doc_id long, n_shingles long, digest binary, marks array<long>"), "sketches")
    classes = stored(
        sketches.filter("doc_id is not null and digest is not null").groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
             F.first("marks").alias("marks"))
        .withColumn("node", F.monotonically_increasing_id()), "classes")
    links = stored(_confirmed_links(documents, classes, _candidate_groups(classes)), "links")
    roots = connected_components(links)
    members = classes.select("node", "digest", "doc_id").join(roots, "node")
    lowest = members.groupBy("root").agg(F.min("doc_id").alias("lowest"))
    merged = members.join(lowest, "root").select("digest", "lowest")
    alone = classes.select("digest", F.col("doc_id").alias("class_id"))
    found = alone.join(merged, "digest", "left").select("digest", F.coalesce("lowest", "class_id").alias("found"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return (sketches.drop("marks").join(found, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def link_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(read_columns(spark, tables_dir, "documents", "doc_id", "text"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` without near duplicates, with their columns unchanged.

    Of each group one row stays: that of the smallest doc_id, or one without a doc_id if no row
    has one.  Rows are told apart by themselves, so rows that share a doc_id are judged by their own texts.
    """
    rows, key = with_row_keys(documents, "documents")
    groups = near_duplicate_groups(rows.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    ids = rows.select(F.col(key).alias("row"), F.struct(F.col("doc_id").isNull(), "doc_id", F.col(key).alias("row")).alias("rank"))
    # Most rows are alone in their group and need no comparison.
    several = groups.filter("row != component_id").select("component_id").distinct()
    ranked = groups.join(several, "component_id").join(ids, "row")
    first = ranked.groupBy("component_id").agg(F.min("rank").alias("first"))
    dropped = ranked.join(first, "component_id").filter(F.col("row") != F.col("first.row")).select(F.col("row").alias(key))
    return rows.join(dropped, key, "left_anti").select(*documents.columns)
