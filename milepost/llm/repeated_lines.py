"""Drop long lines that many documents repeat, such as licences and menus.

A line's key is the line without white space at both ends and with A-Z in lower case.
Keys that enough documents hold keep their lines in the document of the largest id only.

The keys seen so far lie in sorted runs, and no two runs hold the same key.  Documents
come in batches, largest ids first.  Each batch is merged against the runs: keys that
none of them holds (an anti-join) form a new run with the document that keeps them, and
the others only add to their count.  When a level has ``RUNS_A_LEVEL`` runs, they are
compacted into one on the next level, so that there are always few.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.storage import read_columns, stored

MIN_CHARS = 40
MIN_DOCUMENTS = 5
BATCHES = 8
RUNS_A_LEVEL = 4
_SPACE = b" \t\n\v\f\r"


def line_key(line: bytes) -> bytes | None:
    """Digest of a line's key, or None for one that is too short to count."""
    key = line.strip(_SPACE).lower()  # of bytes, this changes A-Z only
    if len(key) < MIN_CHARS or not key.isascii() and len(key.decode()) < MIN_CHARS:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _keys(batches):
    for batch in batches:
        keys = [list({key for line in (text.as_py() or "").encode().split(b"\n") if (key := line_key(line))})
                for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.binary()))], ["doc_id", "lines"])


def _union(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


class LineRuns:
    """Levels of sorted runs ``(line, documents, keeper)``, no line in two of them."""

    def __init__(self):
        self._levels: list[list[DataFrame]] = [[]]
        self._repeats: list[DataFrame] = []

    def runs(self) -> DataFrame:
        return _union([run for level in self._levels for run in level])

    def add(self, batch: DataFrame) -> None:
        """Take in ``batch (line, documents, keeper)``, whose keepers are below those of earlier batches."""
        fresh = batch
        if any(self._levels):
            seen = self.runs().select("line").hint("merge")
            fresh = batch.join(seen, "line", "left_anti")
            self._repeats.append(stored(batch.join(seen, "line", "left_semi").select("line", "documents"), "repeats"))
        self._write(fresh, 0)

    def _write(self, entries: DataFrame, level: int) -> None:
        if level == len(self._levels):
            self._levels.append([])
        self._levels[level].append(stored(entries.repartition("line").sortWithinPartitions("line"), f"run-{level}"))
        if len(self._levels[level]) == RUNS_A_LEVEL:
            full, self._levels[level] = self._levels[level], []
            self._write(_union(full), level + 1)

    def frequent(self, documents: int) -> DataFrame:
        """``(line, keeper)`` of the lines that at least so many documents hold."""
        again = _union([self.runs().select("line", "documents").limit(0), *self._repeats])
        again = again.groupBy("line").agg(F.sum("documents").alias("more"))
        total = F.col("documents") + F.coalesce("more", F.lit(0))
        return self.runs().join(again, "line", "left").filter(total >= documents).select("line", "keeper")


def _repeated_lines(lines: DataFrame) -> DataFrame:
    """``(doc_id, dropped)``: for documents that lose lines, the keys of these."""
    bounds = lines.approxQuantile("doc_id", [k / BATCHES for k in range(1, BATCHES)], 0.01)
    batch = reduce(lambda n, bound: n + (F.col("doc_id") < bound).cast("int"), set(bounds), F.lit(0))
    lines = lines.withColumn("batch", batch)
    index = LineRuns()
    for number in range(len(set(bounds)) + 1):
        held = lines.filter(F.col("batch") == number).select("doc_id", F.explode("lines").alias("line"))
        index.add(stored(held.groupBy("line").agg(F.count_distinct("doc_id").alias("documents"),
                                                  F.max("doc_id").alias("keeper")), "batch"))
    frequent = stored(index.frequent(MIN_DOCUMENTS), "frequent")
    return (lines.select("doc_id", F.explode("lines").alias("line")).join(frequent, "line")
            .filter(F.col("doc_id") != F.col("keeper")).groupBy("doc_id").agg(F.collect_set("line").alias("dropped")))


def _without(batches):
    for batch in batches:
        counts, gone, texts = [], [], []
        for text, dropped in zip(batch.column(1), batch.column(2).to_pylist()):
            text = (text.as_py() or "").encode()
            counts.append(text.count(b"\n") + 1)
            kept = counts[-1]
            if dropped:
                dropped = set(dropped)
                lines = [line for line in text.split(b"\n") if line_key(line) not in dropped]
                kept, text = len(lines), b"\n".join(lines)
            gone.append(counts[-1] - kept)
            texts.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_lines", "n_dropped", "text"])


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Each row of ``documents (doc_id, text)`` without the long lines that other documents repeat.

    Returns ``doc_id``, ``n_lines`` (before), ``n_dropped`` and ``text``, the lines left.  Lines end at
    ``\\n``; a null or empty text is one empty line.  Rows that repeat a doc_id are one document.  Rows
    without one keep all their lines, which do not count.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    lines = stored(documents.filter("doc_id is not null").mapInArrow(_keys, "doc_id long, lines array<binary>")
                   .filter(F.size("lines") > 0), "lines")
    return documents.join(_repeated_lines(lines), "doc_id", "left").select("doc_id", "text", "dropped").mapInArrow(
        _without, "doc_id long, n_lines long, n_dropped long, text string")


def drop_lines_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from the whole ``documents`` table, with a digest of each text that is left."""
    left = drop_repeated_lines(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
