"""The Merkle manifest against a plain Python tree."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from milepost.llm.manifest import FIELDS, build_manifest, verify_documents

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, received string, leaf string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes):
    """Root of a list of nodes and the siblings of each."""
    siblings, level, place = [[] for _ in nodes], nodes, list(range(len(nodes)))
    while len(level) > 1:
        for own, at in zip(siblings, place):
            run = at - at % 16
            own.append(("".join(level[run:at]), "".join(level[at + 1:run + 16])))
        level = [digest(*level[k:k + 16]) for k in range(0, len(level), 16)]
        place = [at // 16 for at in place]
    return level[0], siblings


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(*row[:5]), row))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: climb([entry[2] for entry in sorted(groups[name])]) for name in names}
    root, outside = climb([trees[name][0] for name in names])
    found = []
    for name, beyond in zip(names, outside):
        for (*_, own, row), siblings in zip(sorted(groups[name]), trees[name][1]):
            siblings, node = siblings + beyond, leaf(*row[:4], row[5])
            for left, right in siblings:
                node = digest(left, node, right)
            found.append((row[0], own, trees[name][0], root, digest(*(a + b for a, b in siblings)), node, node == root))
    return found


def assert_tree(spark, rows):
    got = verify_documents(spark.createDataFrame([(*row, "clashing") for row in rows], COLUMNS)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected(rows)))
    return got


def test_groups_of_many_sizes(spark):
    sizes = {None: 1, "": 16, "a": 17, "é": 256, "z": 257, "Z": 4200}
    sizes |= {f"s{i}": 1 for i in range(20)}
    rows, number = [], 0
    for name, size in sizes.items():
        for _ in range(size):
            number = (number + 7919) % 100_003
            text = f"Text {number}"
            rows.append((number, name, None, len(text), text, text.lower() if number % 5 == 0 else text))
    got = assert_tree(spark, rows)
    assert {row["verified"] for row in got if row["doc_id"] % 5} == {True}
    assert {row["verified"] for row in got if row["doc_id"] % 5 == 0} == {False}


def test_nulls_repeated_rows_and_a_lone_row(spark):
    row = (3, "a", "en", 1, "x", "x")
    assert_tree(spark, [row, row, (3, "a", None, None, None, None), (None, None, None, None, None, "x"), (None, "a", None, 0, "", "")])
    lone = assert_tree(spark, [row])[0]
    assert lone["leaf"] == lone["subroot"] == lone["root"] and lone["verified"]
    assert verify_documents(spark.createDataFrame([], COLUMNS)).count() == 0


def test_any_table_with_leaves_has_a_manifest(spark):
    rows = spark.range(40).select(F.col("id").alias("key"), (F.col("id") % 2).alias("part"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    got = build_manifest(rows, "part", "key").collect()
    assert len(got) == 40 and len({row["root"] for row in got}) == 1 and len({row["subroot"] for row in got}) == 2
    assert [len(level["left"]) // 64 for level in next(r for r in got if r["key"] == 39)["siblings"]] == [3, 1, 1]
    assert len(FIELDS) == 5
