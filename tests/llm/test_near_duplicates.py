"""Near duplicates against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from milepost.llm import near_duplicates
from milepost.llm.components import connected_components
from milepost.llm.near_duplicates import keep_one_of_each, near_duplicate_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def expected_components(rows):
    sets = {i: shingles(t) for i, t in rows}
    found = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and found[a] < found[b]:
                    found[b], changed = found[a], True
    return found


def test_groups_equal_brute_force(spark, documents):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one  TWO\n"), (6, "one two three"), (7, "É a b c d"),
            (8, "é a b c d")]
    for family in range(8):
        base = [word() for _ in range(rng.choice([6, 40, 120]))]
        for copy in range(12):  # copies with no to several changed words, around the threshold
            own = list(base)
            for _ in range(copy // 3):
                own[rng.randrange(len(own))] = word()
            rows.append((100 - 7 * len(rows) % 89 + 1000 * family + 100 * copy, " ".join(own)))
    rows = list(dict(rows).items())
    got = {r["doc_id"]: r for r in near_duplicate_groups(documents(rows)).collect()}
    wanted = expected_components(rows)
    assert {i: r["component_id"] for i, r in got.items()} == wanted
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(shingles(t)) for i, t in rows}
    assert all(r["kept"] == (i == wanted[i]) for i, r in got.items())


def test_groups_of_several_blocks_equal_brute_force(spark, documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 6)
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = []
    for family in range(3):
        base = [word() for _ in range(150)]
        for copy in range(40):  # some are linked only to copies that are themselves far from the first
            own = list(base)
            for at in range(0, 5 * (copy // 8), 5):
                own[at] = f"changed{copy // 8}"
            own[-1 - copy % 8] = word()
            rows.append((1000 * family + copy, " ".join(own)))
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(documents(rows)).collect()}
    assert got == expected_components(rows)


def test_only_members_apart_from_the_first_are_compared_across_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 10)
    written = {}

    def stored(df, name):
        written[name] = near_duplicates_stored(df, name)
        return written[name]

    near_duplicates_stored = near_duplicates.stored
    monkeypatch.setattr(near_duplicates, "stored", stored)
    base = [f"word{i}" for i in range(200)]
    rows = [(i, " ".join(base + [f"copy{i}"])) for i in range(100)]
    assert {r["component_id"] for r in near_duplicate_groups(documents(rows)).collect()} == {0}
    assert written["block_links"].count() == 99 and written["loose"].count() == 0


def test_one_of_each_group_stays(documents):
    same = "a b c d e f"
    rows = [(5, same), (3, same), (3, same), (3, "words of another text are here"), (9, "other words are in this one"), (None, same),
            (7, None), (None, "rows without any number are here"), (None, "rows without any number are here")]
    table = documents(rows).selectExpr("*", "doc_id as row_key", "length(text) as score")
    kept = keep_one_of_each(table)
    assert kept.columns == table.columns
    assert sorted((str(r["doc_id"]), r["text"], r["row_key"]) for r in kept.collect()) == sorted(
        (str(i), text, i) for i, text in [rows[1], rows[3], rows[4], rows[6], rows[7]])
    assert keep_one_of_each(documents([])).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(30)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(path + star, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}
