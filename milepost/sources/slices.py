"""Cutting a table into key ranges with about the same number of rows.

Ids cluster by district, so ranges of equal width differ much in size.  The cuts are
quantiles of the rows' keys instead, and each range becomes a condition for one task of
a parallel load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.session import work_dir
from milepost.sources.tables import read_table

DEFAULT_SLICES = 16
# Relative error of a cut is one part in so many rows.
_ACCURACY = 10_000


def slice_bounds(df: DataFrame, key: str, slices: int = DEFAULT_SLICES) -> list[int]:
    """Ascending keys that end all slices but the last; fewer than ``slices - 1`` if some keys are frequent."""
    if slices < 1:
        raise ValueError("a table has at least one slice")
    shares = [k / slices for k in range(1, slices)]
    found = df.agg(F.percentile_approx(key, shares, _ACCURACY), F.max(key)).first() if shares else ((), None)
    return sorted({bound for bound in found[0] or () if bound < found[1]})


def slice_predicates(key: str, bounds: list[int]) -> list[str]:
    """A condition for each slice; together they hold of every row once, those with a null key in the first."""
    if not bounds:
        return ["1 = 1"]
    between = [f"{key} > {low} AND {key} <= {high}" for low, high in zip(bounds, bounds[1:])]
    return [f"{key} <= {bounds[0]} OR {key} IS NULL", *between, f"{key} > {bounds[-1]}"]


def land_slices(table: DataFrame, predicates: list[str], path: str) -> DataFrame:
    """Load each slice of ``table`` by itself and land them all in ``path``, one folder for each ``slice``."""
    parts = [table.filter(predicate).withColumn("slice", F.lit(number)) for number, predicate in enumerate(predicates)]
    reduce(DataFrame.unionByName, parts).write.mode("errorifexists").partitionBy("slice").parquet(path)
    return table.sparkSession.read.schema(parts[0].schema).parquet(path)


def balanced_slices(spark: SparkSession, tables_dir: str, slices: int = DEFAULT_SLICES, output: str | None = None) -> DataFrame:
    """Land the snapshot table in slices of similar size; return the id range and row count of each."""
    table = read_table(spark, tables_dir, "vds_versioned")
    predicates = slice_predicates("id", slice_bounds(table, "id", slices))
    landed = land_slices(table, predicates, output or work_dir(spark, "balanced_slices"))
    return landed.groupBy("slice").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count(F.lit(1)).alias("rows"))
