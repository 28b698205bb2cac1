"""Intermediate tables of the corpus operators.

A table that several later steps read is written once under the session's
shared checkpoint folder and read back.  That cuts the lineage, and a lost
executor costs only the tasks it was running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it back."""
    spark = df.sparkSession
    path = os.path.join(work_dir(spark, "llm"), name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no column of that name."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def with_row_keys(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` stored with a different number for each row, and the name of that column."""
    key = free_name(df, "row_key")
    return stored(df.withColumn(key, F.monotonically_increasing_id()), name), key


def read_columns(spark, tables_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``<tables_dir>/<table>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{table}.parquet")).select(*columns)
