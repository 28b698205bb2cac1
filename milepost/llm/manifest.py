"""A Merkle tree over a dataset, with a proof for every row.

Each row is a leaf: the SHA-256 of its fields.  Within a group the leaves, in
order, are hashed in runs of ``RUN`` until one node is left, the group's subroot;
the subroots are hashed the same way into the root.  Whoever knows the root can
tell from a row and its siblings alone whether the row is unchanged.

A level of the tree is kept as one string for each aligned block of ``BLOCK``
nodes: its digests one after the other, in hex.  Parents are hashes of substrings
of fixed width, and a node's siblings are the substrings on both sides of it.  The
nodes left at the top of the blocks go through the same steps again, so a group of
any size is spread over blocks of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.storage import stored

RUN = 16
BLOCK = RUN ** 2
DIGEST = 64  # characters of a SHA-256 in hex
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_SIBLINGS = "array<struct<left:binary,right:binary>>"
_ROW_BITS = 33  # monotonically_increasing_id keeps the row's number in the low 33 bits


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each as its length in bytes and its text, or ``-`` for null."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(written, fields)), 256)


def _numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``number``, a row's place in its group from 0 on, and ``total``, the group's rows.

    Rows are sorted by ranges, so a group that holds most of them is spread over many tasks.
    """
    placed = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).select(
        "*", F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("row")), "sorted")
    runs = placed.groupBy(F.col(group).alias("of"), F.col("part").alias("at")).agg(
        F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    whole = Window.partitionBy("of")
    earlier = whole.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("of", "at", F.sum("n").over(whole).alias("total"),
                       (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return (placed.join(runs, F.col(group).eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
            .withColumn("number", F.col("row") + F.col("shift")).drop("of", "at", "part", "row", "shift"))


def _parents(level: Column) -> Column:
    """The next level of a block: the hash of each run of digests."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (RUN * DIGEST)).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(
        F.substring(level, i * RUN * DIGEST + 1, F.lit(RUN * DIGEST)), 256)), "").cast("binary")


def _blocks(nodes: DataFrame, *carried: str) -> DataFrame:
    """``nodes (tree, number, total, digest)`` as blocks with their levels and the digest on top."""
    members = F.sort_array(F.collect_list(F.struct("number", "digest", *carried)))
    blocks = nodes.groupBy("tree", F.floor(F.col("number") / BLOCK).alias("block"), "total").agg(members.alias("nodes"))
    # Levels stay binary: a substring of a string is found by walking over its characters.
    blocks = blocks.withColumn("leaves", F.array_join(F.transform("nodes", lambda n: n["digest"]), "").cast("binary"))
    blocks = blocks.withColumn("runs", F.when(F.col("total") > 1, _parents(F.col("leaves"))))
    top = F.coalesce(F.when(F.col("total") > RUN, _parents(F.col("runs"))), "runs", "leaves").cast("string")
    return stored(blocks.withColumn("top", top), "blocks")


def _proved(blocks: DataFrame, above: DataFrame, *result: str) -> DataFrame:
    """One row for each node in ``blocks`` with its siblings up to the root that ``above`` leads to."""
    def beside(level: str, place: Column) -> Column:
        begin = F.floor(place / RUN).cast("int") * (RUN * DIGEST)
        own = (place % RUN) * DIGEST
        return F.when(F.col(level).isNotNull(), F.struct(
            F.substring(level, begin + 1, own).alias("left"),
            F.substring(level, begin + own + DIGEST + 1, (RUN - 1) * DIGEST - own).alias("right")))

    def with_siblings(node: Column, place: Column) -> Column:
        # The leaves of a tree of one node have no level above them.
        own = F.array(F.when(F.col("runs").isNotNull(), beside("leaves", place)),
                      F.when(F.col("total") > RUN, beside("runs", F.floor(place / RUN).cast("int"))))
        return F.struct(node.alias("node"), F.concat(F.filter(own, lambda s: s.isNotNull()), "above").alias("siblings"))

    above = above.withColumnRenamed("siblings", "above")
    return (blocks.join(above.withColumnRenamed("number", "block"), ["tree", "block"])
            .select("tree", *result, F.explode(F.transform("nodes", with_siblings)).alias("found"))
            .select("tree", *result, "found.node.*", "found.siblings"))


def _climb(nodes: DataFrame) -> DataFrame:
    """``(tree, number, root, siblings)`` for ``nodes (tree, number, total, digest)``."""
    if (nodes.agg(F.max("total")).first()[0] or 0) <= 1:
        return nodes.select("tree", "number", F.col("digest").alias("root"), F.array().cast(_SIBLINGS).alias("siblings"))
    blocks = _blocks(nodes)
    return _proved(blocks, _climb(_tops(blocks)), "root").select("tree", "number", "root", "siblings")


def _tops(blocks: DataFrame) -> DataFrame:
    return blocks.select("tree", F.col("block").alias("number"), F.ceil(F.col("total") / BLOCK).alias("total"),
                         F.col("top").alias("digest"))


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(siblings, leaf.cast("string"), lambda node, beside: F.sha2(
        F.concat(beside["left"], node.cast("binary"), beside["right"]), 256))


def siblings_digest(siblings: Column) -> Column:
    """SHA-256 of all sibling digests, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"]).cast("string")), ""), 256)


def build_manifest(rows: DataFrame, group: str, key: str, *carried: str) -> DataFrame:
    """Tree and proofs for ``rows``, which have a column ``leaf`` with a hex SHA-256.

    Returns ``group``, ``key``, ``leaf`` and the ``carried`` columns of each row with
    ``subroot``, ``root`` and ``siblings``, the digests ``left`` and ``right`` of it on each level
    from the leaves up.  Leaves are in ascending order of ``key``, nulls first, and rows that
    repeat a key in that of their leaves.  Groups are in ascending order, null first.  An empty
    table gives no rows.
    """
    leaves = _numbered(rows.select(F.col(group).alias("tree_name"), F.col(key).alias("leaf_key"), "leaf", *carried),
                       "tree_name", "leaf_key", "leaf", *carried)
    names = _numbered(leaves.select("tree_name").distinct().withColumn("all", F.lit(0)), "all", "tree_name")
    names = stored(names.select(F.col("number").alias("tree"), F.col("tree_name").alias("name"), F.col("total").alias("trees")),
                   "groups")
    leaves = (leaves.join(names, F.col("tree_name").eqNullSafe(F.col("name")))
              .select("tree", "number", "total", F.col("leaf").alias("digest"), "leaf_key", *carried))
    blocks = _blocks(leaves, "leaf_key", *carried)
    within = stored(_climb(_tops(blocks)).withColumnRenamed("root", "subroot"), "subtrees")
    subroots = within.filter("number = 0").join(names, "tree").select(
        F.lit(0).alias("tree"), F.col("tree").alias("number"), F.col("trees").alias("total"), F.col("subroot").alias("digest"))
    crown = _climb(stored(subroots, "subroots")).select(
        F.col("number").alias("tree"), "root", F.col("siblings").alias("outside"))
    above = (within.join(crown, "tree").join(names.select("tree", "name"), "tree")
             .withColumn("siblings", F.concat("siblings", "outside")).drop("outside"))
    return _proved(blocks, above, "name", "subroot", "root").select(
        F.col("name").alias(group), F.col("leaf_key").alias(key), F.col("digest").alias("leaf"), *carried,
        "subroot", "root", "siblings")


def verify_documents(documents: DataFrame, received: str = "received") -> DataFrame:
    """Check the texts that arrived against a manifest of the documents as they were sent.

    ``documents`` has ``FIELDS``, of which ``text`` is the text as sent, and the column ``received``
    with the text as it arrived.  Returns per row ``doc_id``, ``leaf``, ``subroot``, ``root`` and
    ``proof_sha256`` of the documents as sent, ``folded_root``, which the received text gives with
    the original siblings, and ``verified``, whether that is the root.
    """
    same = F.col("text").eqNullSafe(F.col(received))
    digests = documents.select(
        F.col("source").cast("string"), F.col("doc_id").cast("long"), leaf_digest(*map(F.col, FIELDS)).alias("leaf"),
        F.when(~same, leaf_digest(*map(F.col, FIELDS[:-1]), F.col(received))).alias("arrived"))
    proved = build_manifest(stored(digests, "digests"), "source", "doc_id", "arrived")
    return (proved.withColumn("folded_root", fold(F.coalesce("arrived", "leaf"), F.col("siblings")))
            .select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("siblings")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
