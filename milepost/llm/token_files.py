"""Token ids of a corpus in ORC files.

Rows are in ascending order of ``doc_id`` through all files.  ORC stores the ids
with integer run-length encoding, in stripes that tasks read independently, with
a row index and a Bloom filter on ``doc_id`` so that looking up documents skips
stripes and row groups by metadata.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from milepost.llm.pieces import tokenizer_file
from milepost.llm.storage import read_columns
from milepost.llm.unit_table import UnitTable
from milepost.session import work_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(32 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}

# Byte-level BPE starts a new token at white space; of a run of it, the last space joins what follows.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_UNITS = re.compile(rf" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
_RARE_WHITE = re.compile(rf"[\0{_WHITE}]".replace(r"\t-\r ", r"\t\x0b-\r"))

# A unit is a word without the space before it, or with the line end before it.  What begins
# with this mark is text as it stands: first words, other white space, texts with special strings.
_AS_IS = "\0"
_WORDS_A_CALL = 64


def text_units(text: str) -> list[str]:
    """The units of a text; the library never merges across them."""
    if not text:
        return []
    if (text[0] in " \n" or text[-1] in " \n" or any(run in text for run in ("  ", " \n", "\n ", "\n\n\n"))
            or _RARE_WHITE.search(text)):
        return [unit[1:] if unit[0] == " " and unit[1:] and unit[1] != _AS_IS and not unit[1].isspace() else _AS_IS + unit
                for unit in _UNITS.findall(text)]
    units = text.replace("\n", " \n").split(" ")
    units[0] = _AS_IS + units[0]
    return units


def unit_ids(tokenizer: Tokenizer, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all units, one after the other, and how many each has.

    The library takes long for each call, so it gets many words at once, each after a line end.
    """
    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64, len(ids))

    single = np.array([unit[0] == _AS_IS or unit == "\n" for unit in units], bool)
    lines = [unit if unit[0] == "\n" else "\n " + unit for unit, own in zip(units, single) if not own]
    ids, _ = encode(["".join(lines[k:k + _WORDS_A_CALL]) for k in range(0, len(lines), _WORDS_A_CALL)])
    others, sizes = encode([unit.removeprefix(_AS_IS) for unit, own in zip(units, single) if own])
    at = np.flatnonzero(ids == encode(["\n"])[0][0])
    after_space = np.array([line[1] == " " for line in lines], np.int64)  # then the line end is not part of the unit
    begin, size = np.zeros((2, len(units)), np.int64)
    begin[~single], size[~single] = at + after_space, np.diff(np.append(at, len(ids))) - after_space
    begin[single], size[single] = len(ids) + np.cumsum(sizes) - sizes, sizes
    ends = np.cumsum(size)
    return np.concatenate((ids, others))[np.repeat(begin - ends + size, size) + np.arange(size.sum())], size


@lru_cache(maxsize=1)
def _encoder(definition: bytes) -> UnitTable:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def split(text: str) -> list[str]:
        # A special string ends what is before it, so such a text is encoded in one go.
        return [_AS_IS + text] if any(s in text for s in special) else text_units(text)

    return UnitTable(split, partial(unit_ids, tokenizer), limit=800_000)  # the library takes long for each new unit


def write_token_files(documents: DataFrame, definition: bytes, path: str, end_id: int = END_ID) -> None:
    """Encode ``documents (doc_id, text)`` and write them to the new folder ``path``.

    ``definition`` is the JSON of a byte-level BPE tokenizer.  Every document ends
    with ``end_id``; a null or empty text has only that.  Columns: ``doc_id``,
    ``part`` (the sorted run it lies in), ``before`` (ids of the run's earlier
    documents), ``n_tokens`` and ``ids``.  Rows without a doc_id come first;
    rows that repeat one lie next to each other in the order of their texts.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def encoded(batches):
        table, before = _encoder(shared.value), 0
        for batch in batches:
            done = 0
            for values, sizes in table.encode([text or "" for text in batch.column(2).to_pylist()]):
                ends = np.cumsum(sizes)
                ids = np.insert(values, ends, end_id)
                ends = np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(sizes)), batch.column(1).slice(done, len(sizes)),
                     pa.array(before + ends[:-1]), pa.array(np.diff(ends)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))],
                    ["doc_id", "part", "before", "n_tokens", "ids"])
                before += int(ends[-1])
                done += len(sizes)

    (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text")
     .select("doc_id", F.spark_partition_id().alias("part"), "text")
     .mapInArrow(encoded, "doc_id long, part int, before long, n_tokens long, ids array<int>")
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    A filter on ``doc_id`` reaches the files' indexes and Bloom filters.
    """
    files = spark.read.schema("doc_id long, part int, before long, n_tokens long, ids array<int>").orc(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each sorted run: their number is that of the writing job's partitions.
    runs = (files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
            .select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base")))
    return (files.join(F.broadcast(runs), "part")
            .select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids"))


def _checksums(batches):
    for batch in batches:
        ids = batch.column(2)
        data = np.ascontiguousarray(ids.flatten().to_numpy(zero_copy_only=False), "<u4")
        ends = np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))))
        sums = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ``documents`` table as token files and describe each document as read back from them."""
    path = os.path.join(work_dir(spark, "llm"), "tokens")
    write_token_files(read_columns(spark, tables_dir, "documents", "doc_id", "text"), tokenizer_file(TOKENIZER), path)
    return (read_token_files(spark, path).select("doc_id", "start", "ids")
            .mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"))
