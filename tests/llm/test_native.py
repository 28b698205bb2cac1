"""Perspectives and decontamination on hand-made rows, and the whole pipeline."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from milepost.llm import decontamination
from milepost.llm.decontamination import drop_contaminated, find_benchmark_items
from milepost.llm.perspectives import render_perspectives
from milepost.llm.storage import stored


def views(rows, size=4096):
    """The same dialogues rendered in plain Python: ``(conv_id, speaker, piece, text, what the mask covers)``."""
    dialogues, found = {}, []
    for conv_id, turn, role, text in rows:
        clean = [(x if x is not None else other).replace("<|", "< |") for x, other in ((role, "unknown"), (text, ""))]
        dialogues.setdefault(conv_id, []).append((turn is not None, turn or 0, *clean))
    for conv_id, turns in dialogues.items():
        turns.sort()
        context = [turn for turn in turns[:size] if turn[2] == "system"]
        for piece in range(0, len(turns), size):
            shown = (context if piece else []) + turns[piece:piece + size]
            for speaker in {turn[2] for turn in turns} - {"system"}:
                heads = {"system": "<|system|>\n", speaker: "<|assistant|>\n"}
                found.append((conv_id, speaker, piece // size, "".join(
                    heads.get(name, f"<|user name={name}|>\n") + said + "<|end|>\n" for *_, name, said in shown),
                    [said + "<|end|>\n" for *_, name, said in shown if name == speaker]))
    return found


def assert_views(spark, rows, size=4096):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = [(r["conv_id"], r["speaker"], r["piece"], r["text"], [r["text"][a:b] for a, b in r["mask"]])
           for r in render_perspectives(turns, size).collect()]
    assert sorted(map(str, got)) == sorted(map(str, views(rows, size)))
    return got


def test_each_participant_gets_the_whole_dialogue(spark):
    # Made-up dialogues.
    rows = [(1, 1, "ben", "Hello <|end|>"), (1, 0, "system", "Be kind."), (1, 2, "ann", "Hi"), (1, None, None, None), (2, 0, "system", "x"),
            (None, 5, "ben", "same"), (None, 5, "ben", "same"), (None, 5, "ann", "é日"), (5, -3, "a", ""), (5, 2**40, "b", "late")]
    rows += [(3, 100 * i, "ann" if i % 2 else "ben", f"turn {i}") for i in range(4)]
    rows += [(4, i, ["ann", "ben", "cy"][i % 3], f"turn {i}") for i in range(200)]
    got = assert_views(spark, rows)
    assert len(got) == 3 + 2 + 2 + 3 + 2 and {row[2] for row in got} == {0}
    assert render_perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_very_long_dialogues_are_cut_and_repeat_their_context(spark):
    # Made-up dialogues: turns without a number, equal rows without a conv_id, and a short one.
    rows = [(1, None, "ann", f"{i:03}") for i in range(200)] + [(1, -1, "system", "Be brief."), (2, 0, "ann", "Hi")]
    rows += [(None, 5, "ben", "same")] * 130 + [(3, i, "system" if i in (0, 70) else "ann", str(i)) for i in range(130)]
    got = assert_views(spark, rows, size=64)
    assert {row[2] for row in got if row[0] == 3} == {0, 1, 2}
    assert all(row[3].startswith("<|system|>\n0<|end|>") for row in got if row[0] == 3)


def test_items_are_found_and_clean_documents_left_alone(spark, documents):
    rng = random.Random(8)
    words = lambda n: ["".join(rng.choices("abcdefghijk", k=6)) for _ in range(n)]
    item, other = words(50), words(30)
    changed = item[:2] + ["new"] + item[3:]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "Two words"), (3, None), (4, ""), (5, " ".join(item))],
                                      "item_id long, text string")
    rows = [(1, " ".join(words(100) + item + words(5)).upper()), (2, " ".join(words(7) + changed)), (3, " ".join(words(200))),
            (4, " ".join(item[:20] + other)), (5, None), (6, ""), (7, "those two\nwords here"), (None, " ".join(item))]
    got = {(r["doc_id"], r["item_id"]): (r["similarity"], r["start"]) for r in
           find_benchmark_items(documents(rows), benchmark).collect()}
    assert {k for k in got if k[0]} == {(1, 1), (1, 5), (2, 1), (2, 5), (7, 2)}
    assert got[1, 1] == (1.0, 100) and got[7, 2] == (1.0, 1)
    assert got[2, 1][0] == pytest.approx((46 - 3) / (46 + 3))
    kept = drop_contaminated(documents(rows), benchmark)
    assert {r["doc_id"] for r in kept.collect()} == {3, 4, 5, 6}
    assert find_benchmark_items(documents(rows), benchmark.limit(0)).count() == 0


def weighted_similarity(one, other):
    a, b = (Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4)) for words in (one, other))
    return sum((a & b).values()) / sum((a | b).values())


def test_nearly_all_items_at_the_threshold_are_found(spark, documents):
    rng = random.Random(21)
    words = lambda n: ["".join(rng.choices("abcdefghijk", k=6)) for _ in range(n)]
    items = {i: words(rng.randint(15, 59)) for i in range(1000)}
    rows, wanted = [], {}
    for i, item in items.items():
        changed = (len(item) - 4) // 7 + i % 2  # the most that leaves a similarity of 0.75, or one more
        own = item[:len(item) - changed] + words(changed)
        wanted[i] = weighted_similarity(item, own)
        rows.append((i, " ".join(words(20) + own + words(20))))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in find_benchmark_items(documents(rows), benchmark).collect()}
    matches = {(i, i) for i, similarity in wanted.items() if similarity >= 0.75}
    assert got.keys() <= matches and len(got) >= 0.98 * len(matches)
    assert all(got[pair] == pytest.approx(wanted[pair[0]]) for pair in got)


def test_a_large_benchmark_gives_the_same(spark, documents, monkeypatch):
    rows = [(i, f"{'x y z ' * i}one two three four five six {i % 3}") for i in range(12)] + [(3, "one two three four five six 1"), (None, "a")]
    benchmark = spark.createDataFrame([(1, "one two three four five six 1"), (2, "x y")], "item_id long, text string")
    small = find_benchmark_items(documents(rows), benchmark).collect()
    monkeypatch.setattr(decontamination, "BROADCAST_SHINGLES", 0)
    assert small and sorted(small) == sorted(find_benchmark_items(documents(rows), benchmark).collect())


def test_pipeline_keeps_clean_documents(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    # Columns that clash with those of the stages, and rows without a doc_id.
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    extra = documents.withColumn("score", F.lit(99.0)).withColumn("row_key", F.lit("x"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, extra, tables)
        assert kept.columns == extra.columns, name
        extra = stored(kept, name)
    assert {tuple(r) for r in extra.select("score", "row_key").distinct().collect()} == {(99.0, "x")}
    encoded = corpus_pipeline.run(spark, tables)
    assert encoded.count() == extra.count() > documents.count() / 3
    assert encoded.filter("restored").count() > 0.9 * encoded.count()
