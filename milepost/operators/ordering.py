"""Tables in a global order, so that readers of a few keys can skip most of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDERED_OPTIONS = {"parquet.block.size": str(8 << 20)}


def order_rows(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` in ascending order of ``keys``, nulls last."""
    return df.orderBy(*(F.asc_nulls_last(key) for key in keys))


def write_ordered(df: DataFrame, path: str, *keys: str) -> None:
    """Write ``df`` to the new folder ``path`` in the order of ``order_rows``.

    Files are cut by ranges of the first key alone, so all rows of one value are in one file
    and the files' ranges do not overlap.  ``df`` should be a stored table, as finding the
    ranges reads it once more.
    """
    (df.repartitionByRange(F.asc_nulls_last(keys[0])).sortWithinPartitions(*(F.asc_nulls_last(key) for key in keys))
     .write.options(**ORDERED_OPTIONS).mode("errorifexists").parquet(path))
