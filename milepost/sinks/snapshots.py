"""Publishing a new version of a table or document store.

Spark cannot safely overwrite a folder it is reading, and a half-written
folder must never become the current one.  So every run writes a new
snapshot folder; only after the write has committed does the store get a new
``CURRENT`` pointer file, and readers follow the newest one.  A failed write raises and leaves the pointer alone.
Nothing is ever deleted here.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER_NAME = "CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder that holds something."""
    fs, folder = _fs(spark, path)
    return fs.exists(folder) and len(fs.listStatus(folder)) > 0


def new_snapshot_path(root: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(root, "snapshots", f"{stamp}-{uuid.uuid4().hex[:8]}")


def write_pointer(spark: SparkSession, root: str, target: str, after: int | None = None) -> None:
    """Make ``target`` the current snapshot of ``root``.

    Each switch adds the pointer file with the next number, by a rename that is
    complete or has not happened.  The highest number counts, so at every moment
    there is a current snapshot.  Of two writers at once, one fails.  A writer that
    builds on an earlier state gives its number as ``after`` and fails if there is a newer one.
    """
    jvm = spark.sparkContext._jvm
    fs, root_path = _fs(spark, root)
    tmp = jvm.org.apache.hadoop.fs.Path(root_path, f".{POINTER_NAME}-{uuid.uuid4().hex}")
    number = (max(_pointers(fs, root_path), default=0) if after is None else after) + 1
    final = jvm.org.apache.hadoop.fs.Path(root_path, f"{POINTER_NAME}-{number:09d}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(target.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(final) or not fs.rename(tmp, final):
        raise IOError(f"could not switch {root} to {target}")


def _pointers(fs, root_path) -> list[int]:
    """Numbers of the pointer files under a store's folder."""
    if not fs.exists(root_path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(root_path)]
    return [int(name.rpartition("-")[2]) for name in names if name.startswith(f"{POINTER_NAME}-")]


def newest_pointer(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and content of the newest pointer of ``root``; (0, None) if nothing was ever published."""
    jvm = spark.sparkContext._jvm
    fs, root_path = _fs(spark, root)
    number = max(_pointers(fs, root_path), default=0)
    if not number:
        return 0, None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(root_path, f"{POINTER_NAME}-{number:09d}"))
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return number, reader.readLine()
    finally:
        stream.close()


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """The folder that the newest pointer of ``root`` names, or None for a store never published."""
    return newest_pointer(spark, root)[1]


def publish(spark: SparkSession, df: DataFrame, root: str, partition_by: list[str] | None = None,
            switch: bool = True) -> str:
    """Write ``df`` as a new Parquet snapshot under ``root`` and, if ``switch``, make it current."""
    target = new_snapshot_path(root)
    writer = df.write.option("compression", "zstd").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    if switch:
        write_pointer(spark, root, target)
    return target
