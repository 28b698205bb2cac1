"""Approximate nearest neighbours by cosine, with a small-world graph in every shard.

The vectors are split into shards of bounded size.  Each shard gets a hierarchy of
graphs whose links are flat arrays, ``links[level][node]``; a search walks down
the levels and widens on the lowest.  Inserting and searching handle many vectors
at once, so the work is array work.  Blocks of queries are sent to every shard and the
nearest of all shards are merged.  A shard's graph is shuffled once: it arrives ahead
of the blocks, and its task keeps it while they stream past.

Equal vectors are one node of the graph.  Of its rows only the first by id can be
among a query's k nearest, so the node lists k + 1 of them.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.llm.storage import read_columns, stored

NEAREST = 5
QUERY_EVERY = 50
SHARD_COMPONENTS = 1 << 20  # numbers in a shard, 8 MB of vectors
QUERY_BLOCK = 1024
LINKS = 12         # a node's links on upper levels; twice as many on the lowest
BEAM = 64          # candidates kept while inserting
SEARCH_BEAM = 256  # candidates kept while searching the lowest level
AT_ONCE = 512      # vectors inserted or searched together


class SmallWorld:
    """Graph over unit vectors, each given as a row of ``points``."""

    def __init__(self, points: np.ndarray, seed: int = 5):
        self.points = points.astype(np.float32)
        rng = np.random.default_rng(seed)
        levels = np.minimum(rng.exponential(1 / np.log(LINKS), len(points)).astype(int), 8)
        order = rng.permutation(len(points))
        self.entry = int(order[np.argmax(levels[order])]) if len(points) else 0
        # The entry comes first, so that every level it is on can be searched from it.
        order = np.concatenate(([self.entry], order[order != self.entry])) if len(points) else order
        self.links = [np.full((len(points), LINKS * (2 if level == 0 else 1)), -1, np.int32)
                      for level in range(int(levels.max(initial=0)) + 1)]
        at = 1
        while at < len(order):
            upto = min(len(order), at + min(AT_ONCE, max(8, at)))
            self._insert(order[at:upto], levels)
            at = upto

    def _insert(self, new: np.ndarray, levels: np.ndarray) -> None:
        start = np.full((len(new), 1), self.entry)
        for level in range(len(self.links) - 1, -1, -1):
            here = levels[new] >= level
            found, near = self._walk(self.points[new], start, level, BEAM if here.any() else 4)
            start = found[:, :4]
            nodes = new[here]
            if not len(nodes):
                continue
            among = self.points[nodes] @ self.points[nodes].T
            np.fill_diagonal(among, -np.inf)
            ids = np.concatenate((found[here], np.broadcast_to(nodes, among.shape)), axis=1)
            near = np.concatenate((near[here], among), axis=1)
            self._link(nodes, *self._spread(ids, near, self.links[level].shape[1] // 2 + LINKS // 2), level)

    def _spread(self, ids: np.ndarray, near: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Choose up to ``count`` candidates that are nearer to the new node than to one another."""
        order = np.argsort(-near, axis=1)[:, :BEAM]
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        vectors = self.points[ids]
        between = vectors @ vectors.transpose(0, 2, 1)
        chosen, closest = np.zeros(ids.shape, bool), np.full(ids.shape, -np.inf, np.float32)
        for k in range(ids.shape[1]):
            take = np.isfinite(near[:, k]) & (closest[:, k] < near[:, k]) & (chosen.sum(axis=1) < count)
            chosen[:, k] = take
            closest[take] = np.maximum(closest[take], between[take, k])
        # Places left over go to the nearest of the rest.
        rank = np.argsort(~chosen, axis=1, kind="stable")[:, :count]
        return np.take_along_axis(ids, rank, 1), np.take_along_axis(near, rank, 1)

    def _link(self, nodes: np.ndarray, ids: np.ndarray, near: np.ndarray, level: int) -> None:
        """Link both ways; a node with too many links keeps the nearest."""
        links, good = self.links[level], np.isfinite(near)
        a, b = np.repeat(nodes, good.sum(axis=1)), ids[good]
        a, b = np.concatenate((a, b)), np.concatenate((b, a))
        touched = np.unique(a)
        old = links[touched]
        a = np.concatenate((a, np.repeat(touched, (old >= 0).sum(axis=1))))
        b = np.concatenate((b, old[old >= 0]))
        a, b = np.divmod(np.unique(a.astype(np.int64) * len(links) + b), len(links))
        order = np.lexsort((-np.einsum("ij,ij->i", self.points[a], self.points[b]), a))
        a, b = a[order], b[order]
        rank = np.arange(len(a)) - np.searchsorted(a, a)
        links[touched] = -1
        keep = rank < links.shape[1]
        links[a[keep], rank[keep]] = b[keep]

    def _walk(self, queries: np.ndarray, start: np.ndarray, level: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Nearest nodes found on one level and their cosines, nearest first, -inf where there are none."""
        rows, links = np.arange(len(queries))[:, None], self.links[level]
        seen = np.zeros((len(queries), len(self.points)), bool)
        ids = np.zeros((len(queries), beam), np.int64)
        near = np.full((len(queries), beam), -np.inf, np.float32)
        fresh = np.zeros((len(queries), beam), bool)
        more = start
        while True:
            new = (more >= 0) & ~seen[rows, more]
            # Of a node reached twice in one step only one place counts.
            order = np.argsort(more, axis=1, kind="stable")
            ordered = np.take_along_axis(more, order, 1)
            repeated = np.zeros(more.shape, bool)
            np.put_along_axis(repeated, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], 1)
            new &= ~repeated
            seen[np.broadcast_to(rows, more.shape)[new], more[new]] = True
            score = np.where(new, np.einsum("qd,qkd->qk", queries, self.points[more]), -np.inf).astype(np.float32)
            ids, near = np.concatenate((ids, more), 1), np.concatenate((near, score), 1)
            fresh = np.concatenate((fresh, new), 1)
            order = np.argsort(-near, axis=1, kind="stable")[:, :beam]
            ids, near, fresh = (np.take_along_axis(x, order, 1) for x in (ids, near, fresh))
            if not fresh.any():
                return ids, near
            expand = np.argsort(~fresh, axis=1, kind="stable")[:, :4]
            usable = np.take_along_axis(fresh, expand, 1)
            np.put_along_axis(fresh, expand, False, 1)
            more = np.where(usable[:, :, None], links[np.take_along_axis(ids, expand, 1)], -1).reshape(len(queries), -1)

    def search(self, queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of about the ``count`` nearest nodes of each unit vector."""
        start = np.full((len(queries), 1), self.entry)
        for level in range(len(self.links) - 1, 0, -1):
            start = self._walk(queries, start, level, 4)[0]
        ids, near = self._walk(queries, start, 0, max(SEARCH_BEAM, count))
        return ids[:, :count], near[:, :count]


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Each vector times a power of two, so that no square overflows or vanishes; cosines stay the same to the last bit."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponent)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    vectors = _scaled(np.stack(rows["vector"].to_numpy()).astype(np.float64))
    content = (vectors, list(rows["ids"]), SmallWorld(_unit(vectors)))
    return pd.DataFrame({"size": [vectors.shape[1]], "shard": [rows["shard"].iloc[0]],
                         "graph": [pickle.dumps(content, protocol=5)]})


def _nearest_in_shard(shard, query_ids: np.ndarray, queries: np.ndarray, count: int) -> pd.DataFrame:
    vectors, members, graph = shard
    ids, near = graph.search(_unit(queries).astype(np.float32), 2 * count + 1)
    row, place = np.nonzero(np.isfinite(near))
    node = ids[row, place]
    score = np.einsum("ij,ij->i", queries[row], vectors[node]) / (
        np.linalg.norm(queries[row], axis=1) * np.linalg.norm(vectors[node], axis=1))
    sizes = [len(members[n]) for n in node]
    found = pd.DataFrame({"query_id": np.repeat(query_ids[row], sizes), "score": np.repeat(score, sizes),
                          "vec_id": np.concatenate([members[n] for n in node] or [[]]).astype(np.int64)})
    found = found[found["query_id"] != found["vec_id"]].sort_values(
        ["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(count)


def _search(count: int):
    """Search rows that are either a graph or a block of queries for the last graph before it."""
    def found(batches):
        shard = None
        for batch in batches:
            for graph, query_ids, block in zip(batch["graph"], batch["query_ids"], batch["vectors"]):
                if graph is not None:
                    shard = pickle.loads(graph)
                    continue
                queries = _scaled(np.stack(block).astype(np.float64))
                for at in range(0, len(queries), AT_ONCE):
                    yield _nearest_in_shard(shard, np.array(query_ids[at:at + AT_ONCE]), queries[at:at + AT_ONCE], count)
    return found


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEAREST) -> DataFrame:
    """The ``count`` nearest ``vectors`` of each of ``queries``, both ``(vec_id, embedding)``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine in
    double precision; ties go to the smaller vec_id.  A query is not its own
    neighbour.  Vectors that are null, zero or hold a null, NaN or infinite
    component take no part, nor do rows without a vec_id; repeated rows count once;
    vectors of different length are never compared.
    """
    def usable(table: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        good = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
        return (table.filter(F.col("vec_id").isNotNull() & good)
                .select(F.col("vec_id").cast("long"), vector.alias("vector")).distinct())

    same = Window.partitionBy("vector").orderBy("vec_id")
    nodes = stored(usable(vectors).withColumn("place", F.row_number().over(same)).filter(F.col("place") <= count + 1)
                   .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "nodes")
    shards = nodes.groupBy(F.size("vector").alias("size")).agg(
        F.ceil(F.count(F.lit(1)) * F.col("size") / SHARD_COMPONENTS).cast("int").alias("shards"))
    sized = nodes.withColumn("size", F.size("vector")).join(F.broadcast(shards), "size")
    graphs = stored(sized.withColumn("shard", F.pmod(F.xxhash64("vector"), F.col("shards")).cast("int"))
                    .groupBy("size", "shard").applyInPandas(_build, "size int, shard int, graph binary"), "graphs")

    asked = stored(usable(queries).withColumn("size", F.size("vector")), "queries")
    blocks = asked.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).cast("int").alias("blocks"))
    packed = (asked.join(F.broadcast(blocks), "size")
              .groupBy("size", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).alias("block"))
              .agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
              .join(F.broadcast(shards), "size")
              .select("size", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
                      F.col("rows.vec_id").alias("query_ids"), F.col("rows.vector").alias("vectors")))
    found = (graphs.unionByName(packed, allowMissingColumns=True)
             .repartition("size", "shard").sortWithinPartitions("size", "shard", F.col("graph").isNull())
             .select("graph", "query_ids", "vectors")
             .mapInPandas(_search(count), "query_id long, score double, vec_id long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbours of every fiftieth vector among the whole ``embeddings`` table."""
    vectors = read_columns(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return nearest(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
