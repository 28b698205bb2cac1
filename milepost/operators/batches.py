"""Exact, partition-independent numbering and cutting into batches.

A bare ``row_number()`` over the whole table sends every row to one task.
Instead the rows are range-partitioned on the order key and sorted within
partitions; each row's position inside its partition comes from
``monotonically_increasing_id`` and each partition's offset from the row
counts of the partitions before it.  The range-partitioned data is
checkpointed first, so the counts and the positions are read from the same
materialised partitions even if a task is retried.  The driver only ever
sees one count per partition.
"""

from __future__ import annotations

import os
import uuid
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.session import checkpoint_root
from milepost.sinks.snapshots import has_files

DEFAULT_BATCH_SIZE = 500
# Documents, at most, that one task cuts into batches; rounded up to whole batches.
SHARE_ROWS = 20_000
# Up to so many batch numbers are broadcast.
BROADCAST_BATCHES = 1_000_000
_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(spark: SparkSession, df: DataFrame, order_by: str, out: str = "number") -> DataFrame:
    """Add ``out`` = 0-based rank of each row by ``order_by`` (ties broken arbitrarily)."""
    checkpoint_root(spark)
    ranged = (df.repartitionByRange(order_by)
              .sortWithinPartitions(order_by)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          .bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
              .checkpoint(eager=True))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()
    sizes = dict((r["_part"], r["n"]) for r in counts)
    parts = sorted(sizes)
    starts = [0] + list(accumulate(sizes[p] for p in parts))[:-1]
    offsets = spark.createDataFrame(list(zip(parts, starts)), "_part int, _offset bigint")
    # One row per partition: bounded by the partition count, not the data.
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(out, F.col("_offset") + F.col("_pos"))
            .drop("_part", "_pos", "_offset"))


def assign_batches(spark: SparkSession, df: DataFrame, order_by: str,
                   size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Add ``number``, ``batch = floor(number / size)`` and ``share``, the task that has the whole batch.

    ``order_by`` is a column of distinct values.  It is numbered on its own first, which tells where
    shares of whole batches begin.  So each row with all its columns is shuffled once, straight to
    its batch, and ``gather_batches`` needs no other shuffle.  ``df`` is read twice.
    """
    if size < 1:
        raise ValueError("batch size must be positive")
    numbered = number_rows(spark, df.select(order_by), order_by)
    rows = numbered.count()
    wanted = min(SHARE_ROWS, -(-rows // spark.sparkContext.defaultParallelism))
    step = size * max(1, -(-wanted // size))
    # One value per task: bounded by the number of tasks, not the data.
    starts = numbered.filter((F.col("number") % step == 0) & (F.col("number") > 0)).select(order_by).sort(order_by).collect()
    begun = F.array(*(F.lit(row[0]) for row in starts)).cast(f"array<{df.schema[order_by].dataType.simpleString()}>")
    share = F.size(F.filter(begun, lambda start: start <= F.col(order_by)))
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (df.withColumn("share", share).repartitionById(len(starts) + 1, F.col("share"))
            .sortWithinPartitions(order_by)
            .withColumn("number", F.col("share") * F.lit(step).cast("bigint") + position)
            .withColumn("batch", F.floor(F.col("number") / F.lit(size)).cast("bigint")))


def gather_batches(batched: DataFrame) -> DataFrame:
    """``(batch, documents)``: one row per batch of ``assign_batches``, its documents in number order.

    Every batch holds at most ``size`` documents, so the grouping is bounded.
    """
    return (batched.groupBy("share", "batch")
            .agg(F.sort_array(F.collect_list(F.struct("number", "doc_id", "body"))).alias("documents"))
            .select("batch", "documents"))


def request_payloads(gathered: DataFrame) -> DataFrame:
    """One ``{"docs": [...]}`` request body for each row of ``gather_batches``."""
    docs = F.array_join(F.transform("documents", lambda d: d["body"]), ",")
    return gathered.select("batch", F.concat(F.lit('{"docs":['), docs, F.lit("]}")).alias("payload"),
                           F.size("documents").alias("documents"))


def batch_payloads(batched: DataFrame) -> DataFrame:
    """One ``{"docs": [...]}`` request body per batch of ``assign_batches``, documents in number order."""
    return request_payloads(gather_batches(batched))


def for_join(numbers: DataFrame) -> DataFrame:
    """Batch numbers for a join with whole batches, which stay where they are unless the numbers are very many."""
    few = numbers.limit(BROADCAST_BATCHES + 1).count() <= BROADCAST_BATCHES
    return F.broadcast(numbers) if few else numbers


def deliver(payloads: DataFrame, send, ledger: str) -> None:
    """Call ``send(batch, payload)`` on the executors for every batch that ``ledger`` does not have yet.

    ``ledger`` is a folder with the numbers of acknowledged batches.  Each attempt adds those
    that ``send`` returned from, also if others failed, and then fails the job.  A task may run more
    than once, or an attempt end before it is recorded, so ``send`` must be idempotent (a bulk
    upsert of the same documents is).
    """
    def attempt(batches):
        for rows in batches:
            errors = []
            for batch, payload in zip(rows["batch"], rows["payload"]):
                try:
                    send(int(batch), payload)
                    errors.append(None)
                except Exception as error:  # recorded with the batch, and raised below
                    errors.append(f"{type(error).__name__}: {error}")
            yield pd.DataFrame({"batch": rows["batch"], "error": pd.Series(errors, dtype="object")})

    spark, path = payloads.sparkSession, os.path.join(ledger, uuid.uuid4().hex)
    waiting = payloads.join(for_join(acknowledged(spark, ledger)), "batch", "left_anti").select("batch", "payload")
    waiting.mapInPandas(attempt, "batch long, error string").write.mode("errorifexists").parquet(path)
    failed = spark.read.parquet(path).filter("error is not null").agg(F.count(F.lit(1)).alias("n"), F.min_by("error", "batch")).first()
    if failed["n"]:
        raise RuntimeError(f"{failed['n']} batches were not acknowledged; the first failed with {failed[1]}")


def acknowledged(spark: SparkSession, ledger: str) -> DataFrame:
    """``batch``: numbers of the batches that an attempt in ``ledger`` delivered."""
    schema = "batch long, error string"
    if not has_files(spark, ledger):
        return spark.createDataFrame([], schema).select("batch")
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(ledger)
    return rows.filter("error is null").select("batch").distinct()
