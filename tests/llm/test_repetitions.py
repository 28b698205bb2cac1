"""Periodic runs against a search for every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from milepost.llm.repetitions import find_repetitions, periodic_runs, summarize_repetitions


def every_run(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - begin + period
            own = words[begin:begin + length]
            smaller = any(own[p:] == own[:-p] for p in range(1, period))
            if end > begin and length >= max(6, 4 * period) and not smaller:
                found.append((begin, length, period))
            begin = max(end, begin + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 50))]
        if len(words) > 12:
            period, begin = rng.randint(1, len(words) // 4), rng.randrange(len(words) // 2)
            for i in range(begin + period, min(len(words), begin + period * rng.randint(3, 9))):
                words[i] = words[i - period]
        assert periodic_runs(np.array(words, np.uint64)) == every_run(words)


def test_long_texts_of_one_word_and_of_a_repeated_passage():
    assert periodic_runs(np.zeros(100_000, np.uint64)) == [(0, 100_000, 1)]
    passage = np.random.default_rng(1).integers(0, 40, 700).astype(np.uint64)
    assert (0, 70_000, 700) in periodic_runs(np.tile(passage, 100))


def test_texts_keep_one_period_of_each_run(documents):
    rows = [(1, "so  we go on and\non and on and on and on"), (2, "a A a A a A a"), (3, None), (4, ""), (5, "x " * 5), (6, "x " * 6),
            (7, "é\x85b " * 6), (None, "no no no no no no"), (1, "again"), (8, "a a a a a a b b b b b b")]
    got = find_repetitions(documents(rows)).collect()
    assert [(r["doc_id"], r["text"]) for r in got] == [
        (1, "so we go on and"), (2, "a A a A a A a"), (3, ""), (4, ""), (5, "x x x x x"), (6, "x"), (7, "é\x85b"),
        (None, "no"), (1, "again"), (8, "a b")]
    assert [tuple(run) for run in got[0]["runs"]] == [(3, 9, 2)] and got[1]["strongest"] is None
    assert tuple(got[9]["strongest"]) == (0, 6, 1) and got[9]["n_words"] == 12
    assert find_repetitions(documents([])).count() == 0


def test_summary(documents):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = {r["doc_id"]: tuple(r)[1:] for r in summarize_repetitions(documents([(1, "a b " * 4 + "a c"), (2, None)])).collect()}
    assert rows == {1: (1, 0, 9, 2, 4500, sha("0,9,2\n"), sha("a b c")), 2: (0, None, None, None, None, sha(""), sha(""))}
