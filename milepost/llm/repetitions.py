"""Periodic runs in texts: stretches in which the same words come again and again.

A run is a stretch of consecutive words with smallest period ``q``: words ``q`` apart
are identical, it covers the period ``MIN_REPEATS`` times, and no word beside it extends
it.  All runs of a text are found exactly:

1. Its suffixes are sorted, with the number of words that neighbours have in common.
2. Classes of suffixes are united in descending order of that number, as in Kruskal's
   algorithm, each class being an ordered set of positions.
3. Where a union brings two positions next to each other whose distance is within the
   common length, the text repeats itself at that distance, and a run begins there.
   Two starts of one run meet in this way before anything comes between them, so
   multiples of a period are never seen.
"""

from __future__ import annotations

from bisect import bisect, insort
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_REPEATS = 4
MIN_WORDS = 6
# Words that two starts of a run have in common at least: those of a run but its first period.
MIN_COMMON = min(max(MIN_WORDS, MIN_REPEATS * q) - q for q in range(1, MIN_WORDS + 1))

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUN_SQL = "struct<start:long,length:long,period:long>"


def _repeats(words: np.ndarray) -> bool:
    """Whether some ``MIN_COMMON`` consecutive words occur twice; texts with a run always do."""
    count = len(words) - MIN_COMMON + 1
    if count < 2:
        return False
    grams = np.zeros(count, np.uint64)
    for k in range(MIN_COMMON):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[k:k + count]
    grams.sort()
    return bool((grams[1:] == grams[:-1]).any())


def common_prefixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the order of a text's suffixes and how many words they have in common."""
    size, step = len(words), 1
    ranks = [np.unique(words, return_inverse=True)[1]]
    while ranks[-1].max() < size - 1:
        after = np.zeros(size, np.int64)
        after[:-step] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * (size + 1) + after, return_inverse=True)[1])
        step *= 2
    order = np.argsort(ranks[-1])
    left, right = order[:-1], order[1:]
    common = np.zeros(size - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        # Equal ranks mean 2 ** level equal words, since suffixes end at different places.
        padded = np.append(ranks[level], -1)
        a, b = np.minimum(left + common, size), np.minimum(right + common, size)
        common += np.where((a < size) & (b < size) & (padded[a] == padded[b]), 1 << level, 0)
    return left, right, common


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a text given by a number for each word, in order."""
    if not _repeats(words):
        return []
    left, right, common = common_prefixes(words)
    order = np.argsort(-common, kind="stable")
    order = order[common[order] >= MIN_COMMON]
    home: dict[int, list[int]] = {}
    runs = []

    def meet(i: int, j: int, shared: int) -> None:
        period = j - i
        if (period <= shared and shared + period >= max(MIN_WORDS, MIN_REPEATS * period)
                and (i == 0 or words[i - 1] != words[j - 1])):
            runs.append((i, shared + period, period))

    for i, j, shared in zip(left[order].tolist(), right[order].tolist(), common[order].tolist()):
        large, small = home.get(i) or [i], home.get(j) or [j]
        if len(large) < len(small):
            large, small = small, large
        places = [bisect(large, at) for at in small]
        for k, (at, place) in enumerate(zip(small, places)):
            # Only neighbours from the other class are new, and share exactly this many words.
            if place and (k == 0 or places[k - 1] != place):
                meet(large[place - 1], at, shared)
            if place < len(large) and (k + 1 == len(small) or places[k + 1] != place):
                meet(at, large[place], shared)
        for at in small:
            insort(large, at)
            home[at] = large
        home[i] = home[j] = large
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run that repeats its period most often; of equal ones the first, then the one of the smallest period."""
    return min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)


def _struct(runs: list[tuple[int, int, int] | None]) -> pa.Array:
    columns = list(zip(*(run or (0, 0, 0) for run in runs))) or [(), (), ()]
    return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], fields=list(_RUN),
                                      mask=pa.array([run is None for run in runs], pa.bool_()))


def _find(batches):
    for batch in batches:
        counts, found, texts = [], [], []
        for text in batch.column(1):
            # Splitting bytes parts words at the white space of ASCII only.
            words = (text.as_py() or "").encode().split()
            runs = periodic_runs(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64))
            counts.append(len(words))
            found.append(runs)
            if runs:
                keep = np.ones(len(words), bool)
                for start, length, period in runs:
                    keep[start + period:start + length] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            texts.append(b" ".join(words))
        ends = np.cumsum([0, *map(len, found)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _struct([run for runs in found for run in runs])),
             _struct(list(map(_strongest, found))), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "runs", "strongest", "text"])


def find_repetitions(documents: DataFrame) -> DataFrame:
    """Runs in each row of ``documents (doc_id, text)``.

    Returns ``doc_id``, ``n_words``, ``runs`` as ``(start, length, period)`` in words and in order,
    ``strongest``, the run that repeats its period most often (null without runs), and ``text`` with
    one period left of each run and one space between words.  A word is a stretch of characters other
    than space and tab to carriage return, and counts as equal only if it is the same in every character.
    Null and empty texts have no words.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _find, f"doc_id long, n_words long, runs array<{_RUN_SQL}>, strongest {_RUN_SQL}, text string")


def summarize_repetitions(documents: DataFrame) -> DataFrame:
    """One line on each document: number of runs, the strongest one, and digests of runs and collapsed text."""
    written = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return find_repetitions(documents).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(written, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
