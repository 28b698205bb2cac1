"""Text quality by a factorisation machine.

A document is a sparse vector: the hashed words of its whole text, weighted by
their share of it, and one indicator per structure statistic and its bin (word
length, share of capitals, repetition, ...).  The score is the logistic function
of ::

    bias + sum_i w_i x_i + 1/2 sum_f ((sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2)

whose last term equals the sum over all pairs of features of their interaction,
but takes time linear in the number of features.  Only the text is read, so a
document's source, language and id cannot influence its score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from milepost.llm.storage import free_name, read_columns
from milepost.llm.text_arrays import Words, text_slices, words_of

WORD_BUCKETS = 1 << 15
FACTORS = 8
TRAINING_ROWS = 6000
EPOCHS = 12

# Bin limits of each structure statistic; a value's bin is the number of limits it reaches.
STATISTICS = {
    "words": np.array([1, 5, 10, 20, 50, 100, 200, 500, 1000, 3000, 10000.0]),
    "mean word length": np.array([2, 3, 4, 5, 6, 7, 8, 10, 14.0]),
    "capitals": np.array([0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7]),
    "digits": np.array([0.001, 0.01, 0.03, 0.1, 0.2, 0.4]),
    "punctuation": np.array([0.005, 0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.35]),
    "distinct words": np.array([0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]),
    "words without letters": np.array([0.005, 0.02, 0.05, 0.1, 0.2, 0.4]),
    "words a line": np.array([2, 5, 10, 15, 20, 30, 50, 100, 300.0]),
    "most frequent word": np.array([0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5]),
}
_FIRST_BIN = dict(zip(STATISTICS, np.cumsum([WORD_BUCKETS, *(len(x) + 1 for x in STATISTICS.values())])))
FEATURES = WORD_BUCKETS + sum(len(x) + 1 for x in STATISTICS.values())

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
_LETTER = _CAPITAL | ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))) | (_BYTES >= 128)
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT


@dataclass
class Features:
    """Sparse rows: feature ``index[k]`` has ``value[k]`` in row ``row[k]``; rows are in order."""

    row: np.ndarray
    index: np.ndarray
    value: np.ndarray
    rows: int


def features_of(words: Words) -> Features:
    """Features of each text of a run; one without words has its statistics only."""
    texts = len(words.first) - 1
    count = np.diff(words.first)
    owner = np.repeat(np.arange(texts), count)
    bucket = (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    keys, times = np.unique(owner * WORD_BUCKETS + bucket, return_counts=True)
    row, index = np.divmod(keys, WORD_BUCKETS)
    per_word = 1 / np.maximum(count, 1)

    def total(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags)))
        return sums[bounds[1:]] - sums[bounds[:-1]]

    size = np.maximum(np.diff(words.offsets), 1)
    letters = np.concatenate(([0], np.cumsum(_LETTER[words.data])))
    most = np.zeros(texts, np.int64)
    np.maximum.at(most, row, times)
    statistics = {
        "words": count,
        "mean word length": total(words.end - words.start, words.first) * per_word,
        "capitals": total(_CAPITAL[words.data], words.offsets) / size,
        "digits": total(_DIGIT[words.data], words.offsets) / size,
        "punctuation": total(_MARK[words.data], words.offsets) / size,
        "distinct words": np.bincount(row, minlength=texts) * per_word,
        "words without letters": total(letters[words.end] == letters[words.start], words.first) * per_word,
        "words a line": count / (1 + total(words.data == ord("\n"), words.offsets)),
        "most frequent word": most * per_word,
    }
    bins = [_FIRST_BIN[name] + np.searchsorted(limits, statistics[name], "right") for name, limits in STATISTICS.items()]
    row = np.concatenate((row, np.tile(np.arange(texts), len(bins))))
    index = np.concatenate((index, *bins))
    value = np.concatenate((times * per_word[keys // WORD_BUCKETS], np.full(texts * len(bins), 0.5)))
    order = np.argsort(row, kind="stable")
    return Features(row[order], index[order], value[order].astype(np.float32), texts)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, x: Features) -> np.ndarray:
        """Log odds of good quality, by the sum-of-squares identity."""
        first = np.searchsorted(x.row, np.arange(x.rows))
        scaled = self.factors[x.index] * x.value[:, None]
        pairs = np.add.reduceat(scaled, first) ** 2 - np.add.reduceat(scaled ** 2, first)
        return self.bias + np.add.reduceat(self.weights[x.index] * x.value, first) + pairs.sum(axis=1) / 2


def fit(x: Features, labels: np.ndarray, seed: int = 3) -> FactorisationMachine:
    """Fit by mini-batch gradient descent with per-parameter step sizes.

    ``labels`` are 0 or 1 by row.  With one class only, every score leans to it.
    """
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(FEATURES, np.float32),
                                 rng.normal(0, 0.05, (FEATURES, FACTORS)).astype(np.float32))
    seen_w, seen_v = np.full(FEATURES, 1e-6, np.float32), np.full((FEATURES, FACTORS), 1e-6, np.float32)
    first = np.searchsorted(x.row, np.arange(x.rows + 1))
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(x.rows), max(1, x.rows // 64)):
            if not len(rows):
                continue
            size = first[rows + 1] - first[rows]
            at = np.repeat(first[rows] - np.concatenate(([0], np.cumsum(size)[:-1])), size) + np.arange(size.sum())
            part = Features(np.repeat(np.arange(len(rows)), size), x.index[at], x.value[at], len(rows))
            error = (1 / (1 + np.exp(-np.clip(model.margins(part), -30, 30))) - labels[rows]).astype(np.float32)
            scaled = model.factors[part.index] * part.value[:, None]
            sums = np.add.reduceat(scaled, np.searchsorted(part.row, np.arange(len(rows))))
            step = (error[part.row] * part.value)[:, None]
            used, place = np.unique(part.index, return_inverse=True)
            grad_w = np.bincount(place, step[:, 0], len(used)).astype(np.float32) + 1e-4 * model.weights[used]
            grad_v = np.zeros((len(used), FACTORS), np.float32)
            np.add.at(grad_v, place, step * (sums[part.row] - scaled))
            grad_v += 1e-3 * model.factors[used]
            seen_w[used] += grad_w ** 2
            seen_v[used] += grad_v ** 2
            model.weights[used] -= 0.3 * grad_w / np.sqrt(seen_w[used])
            model.factors[used] -= 0.05 * grad_v / np.sqrt(seen_v[used])
            model.bias -= 0.02 * float(error.mean())
    return model


def _training_features(batches):
    for batch in batches:
        labels = batch.column(0).to_numpy(zero_copy_only=False)
        done = 0
        for data, offsets in text_slices(batch.column(1)):
            x = features_of(words_of(data, offsets))
            first = np.searchsorted(x.row, np.arange(x.rows + 1))
            lists = lambda a: pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(a))
            yield pa.RecordBatch.from_arrays(
                [pa.array(labels[done:done + x.rows], pa.int32()), lists(x.index.astype(np.int32)), lists(x.value)],
                ["quality", "index", "value"])
            done += x.rows


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: crc32 of its id as text leaves 1 by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on at most ``rows`` labelled documents that are not held out.

    The sample is spread by a hash of the id, so it does not depend on the order
    or the partitioning of the table.  Its features are computed in the tasks;
    only those of the sample come to the driver.
    """
    sample = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", F.col("quality").cast("int").alias("quality")).orderBy(F.xxhash64("doc_id"), "quality")
              .limit(rows))
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")
    got = texts.mapInArrow(_training_features, "quality int, index array<int>, value array<float>").toArrow()
    index, value = got["index"].combine_chunks(), got["value"].combine_chunks()
    size = np.array([len(x) for x in index], np.int64)
    x = Features(np.repeat(np.arange(len(size)), size), index.flatten().to_numpy().astype(np.int64),
                 value.flatten().to_numpy(), len(size))
    return fit(x, got["quality"].to_numpy().astype(np.float32))


def score(documents: DataFrame, model: FactorisationMachine, name: str = "score") -> DataFrame:
    """``documents`` with the column ``name``, from 0 to 1 and higher for better text.

    Reads the column ``text`` whole; null and empty texts are scored by their
    (empty) statistics.  A column that already has the name is replaced.
    """
    documents = documents.drop(name)
    at = documents.columns.index("text")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        for batch in batches:
            margins = [shared.value.margins(features_of(words_of(*part))) for part in text_slices(batch.column(at))]
            odds = np.concatenate(margins) if margins else np.zeros(0)
            result = pa.array(1 / (1 + np.exp(-np.clip(odds.astype(np.float64), -500, 500))))
            yield pa.RecordBatch.from_arrays([*batch.columns, result], [*batch.schema.names, name])

    return documents.mapInArrow(scored, StructType([*documents.schema.fields, StructField(name, DoubleType())]))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from 0.5 on)."""
    documents = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    model = train(documents, read_columns(spark, tables_dir, "labels", "doc_id", "quality"))
    return score(documents, model).select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` that score at least 0.5, with their columns unchanged."""
    name = free_name(documents, "score")
    return score(documents, train(documents, labels), name).filter(F.col(name) >= 0.5).drop(name)
