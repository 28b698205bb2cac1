"""Repeated lines against a dictionary of the documents that hold each of them."""

from __future__ import annotations

import random
from collections import defaultdict

from milepost.llm.repeated_lines import LineRuns, drop_repeated_lines


def key(line):
    return line.strip(" \t\n\v\f\r").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def expected(rows):
    held, found = defaultdict(set), []
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 40:
                held[key(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if doc_id is None or len(held[key(line)]) < 5 or max(held[key(line)]) == doc_id]
        found.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return found


def assert_lines(documents, rows):
    got = [tuple(row) for row in drop_repeated_lines(documents(rows)).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected(rows)))
    return got


def test_lines_equal_brute_force(documents):
    rng = random.Random(6)
    shared = ["".join(rng.choices("abcdefg  É", k=rng.choice([38, 40, 44, 90]))).strip() for _ in range(40)]
    change = [str.upper, str.lower, lambda s: f"\t {s}\r", lambda s: s, lambda s: s]
    rows = [(i, "\n".join(rng.choice(change)(rng.choice(shared)) for _ in range(rng.randint(0, 4)))) for i in rng.sample(range(10**6), 400)]
    assert sum(row[2] for row in assert_lines(documents, rows)) > 50


def test_threshold_nulls_and_repeated_rows(documents):
    four, five, accents = "four documents hold this line, so it stays", "five documents hold this line, all but one lose it", "é" * 39
    rows = [(i, four) for i in range(4)] + [(i, f"{five}\n{five.upper()} \nown") for i in range(10, 15)] + [(i, accents) for i in range(20, 30)]
    rows += [(0, four), (14, f"x\n{five}"), (None, five), (None, four), (31, None), (32, ""), (33, "\n\n")]
    got = assert_lines(documents, rows)
    assert {row[0] for row in got if row[2]} == {10, 11, 12, 13}
    assert drop_repeated_lines(documents([])).count() == 0


def test_runs_are_compacted_and_never_share_a_line(spark):
    index = LineRuns()
    for batch in range(9):
        rows = [(bytes([n]), 1, 100 - batch) for n in range(batch * 3, batch * 3 + 6)]
        index.add(spark.createDataFrame(rows, "line binary, documents long, keeper long"))
    runs = index.runs().collect()
    assert len(runs) == len({bytes(row["line"]) for row in runs}) == 30
    assert [len(level) for level in index._levels] == [1, 2]
    assert {(bytes(r["line"])[0], r["keeper"]) for r in index.frequent(2).collect()} == {(n, 101 - n // 3) for n in range(3, 27)}
