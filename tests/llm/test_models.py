"""Trained operators: held-out accuracy, odd rows, and the exact parts around them."""

from __future__ import annotations

import numpy as np

from milepost.llm import main_text, neighbours, private_data, quality


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = quality.score_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = scored.filter("held_out").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_pair_term_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    model = quality.FactorisationMachine(0.5, rng.normal(size=quality.FEATURES), rng.normal(size=(quality.FEATURES, 4)))
    index, value = np.array([3, 8, 20, 7]), np.array([0.5, 1.0, 0.2, 0.1])
    got = model.margins(quality.Features(np.zeros(4, int), index, value, 1))[0]
    pairs = sum(model.factors[index[a]] @ model.factors[index[b]] * value[a] * value[b] for a in range(4) for b in range(a))
    assert np.isclose(got, 0.5 + model.weights[index] @ value + pairs)


def test_quality_of_odd_rows(spark, documents):
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, quality int")
    docs = documents([(1, "fine words in a row"), (2, "x x x x"), (None, None), (4, ""), (4, "")])
    assert quality.score(docs, quality.train(docs, labels)).count() == 5
    assert quality.keep_good(docs, labels).columns == docs.columns
    assert quality.keep_good(documents([]), labels).count() == 0


def test_private_data_patterns_and_additions():
    # Made-up addresses and numbers.
    text = "a@b.c._x@y.zz 1.2.3.4.5.6.7.8 300.1.1.1, 4111 1111 1111 1111, +44 20 7946 0958 v1.2.3"
    found = [(kind, text[a:b]) for kind, a, b in private_data.pattern_spans(text)]
    assert found == [("email", "a@b.c"), ("email", "._x@y.zz"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0958")]
    (base, added), = private_data.find_spans(["please call (578) 555-6437 or come by"], private_data.trained_tagger())
    assert base == [] and added == [("phone", 12, 26)]


def test_written_out_addresses_in_texts_without_digits():
    # Made-up addresses.
    addresses = ["ann (at) example.org", "ann [at] example.org", "ann(at)example.org", "ann[at]example.org"]
    texts = [f"{'so we walk on ' * 9}and write to {address} about the garden {'and so on ' * 9}" for address in addresses]
    found = private_data.find_spans(texts, private_data.trained_tagger())
    assert [[(kind, text[a:b]) for kind, a, b in added] for text, (_, added) in zip(texts, found)] == [
        [("email", address)] for address in addresses]


def test_tagger_on_unseen_lines():
    rng = np.random.default_rng(99)
    lines = [private_data._training_line(rng) for _ in range(300)]
    got = private_data.trained_tagger().label(np.stack([private_data._codes(t) for t, _ in lines], 1))
    assert np.mean(got == np.stack([labels for _, labels in lines], 1)) > 0.95


def test_redaction_keeps_columns_and_nulls(documents):
    docs = documents([(1, "mail bob@example.com now"), (2, None), (3, "")])
    got = private_data.redact_documents(docs)
    assert got.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {1: "mail [EMAIL] now", 2: None, 3: ""}


def test_main_text_of_unseen_pages(spark):
    rng = np.random.default_rng(5)
    pages = [main_text.labelled_page(rng) for _ in range(100)]
    got = main_text.trained_labeller().label(main_text.describe([blocks for blocks, _ in pages]))
    assert np.mean(got == np.concatenate([labels for _, labels in pages])) > 0.98
    html = ('<nav><ul><li><a href="/">Home</a></li></ul></nav><article><h1>A &amp; B</h1><p>First \n part<br>of it.<p>Second '
            'part is here.</article><script>var x="<p>no</p>"</script><footer>&copy; x</footer>')
    rows = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_text.extract_main_text(rows).collect()}
    assert got == {1: ("A & B\nFirst part of it.\nSecond part is here.", 44), 2: ("", 0), 3: ("", 0)}


def test_head_without_end_tag():
    texts = lambda html: [block.text for block in main_text.read_blocks(html)]
    start = "<html><head><meta charset=utf-8><title>T</title><style>p {}</style><script>x()</script>\n"
    for end in ("", "</head>"):
        assert texts(f"{start}{end}<body><article><p>One<p>Two</article></body></html>") == ["One", "Two"]
        assert texts(f"{start}{end}<p>One<title>no</title><p>Two") == ["One", "Two"]
        assert texts(f"{start}{end}One<p>Two") == ["One", "Two"]
    article = "<body><article><h1>A title</h1><p>First part of it.<p>Second part is here.</article></body></html>"
    assert main_text.extract([start + article], main_text.trained_labeller()) == ["A title\nFirst part of it.\nSecond part is here."]


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16))
    vectors[100:140] = vectors[100]  # equal vectors tie, and the smaller id wins
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (None, [1.0] * 16), (5, vectors[5].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.filter("vec_id % 50 = 0"), 5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        best = np.lexsort((np.arange(3000), -score))[:5].tolist()
        own = [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == query]
        assert len(own) == 5
        hits += len(set(own) & set(best))
        if query == 100:
            assert own == best
    assert hits >= 0.9 * 300


def test_extreme_components_and_several_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_COMPONENTS", 600)
    rng = np.random.default_rng(8)
    rows = [(i, (rng.normal(size=6) * 10.0 ** rng.choice([-200, 0, 200])).tolist()) for i in range(700)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["rank"]): r for r in neighbours.nearest(table, table.filter("vec_id % 50 = 0")).collect()}
    unit = np.array([np.array(v) / np.abs(v).max() for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    right = 0
    for query in range(0, 700, 50):
        near = unit @ unit[query]
        near[query] = -2
        wanted = np.argsort(-near)[:5]
        own = [found[query, rank] for rank in range(1, 6)]
        right += len({r["vec_id"] for r in own} & set(wanted.tolist()))
        assert all(abs(r["score"] - near[r["vec_id"]]) < 1e-12 for r in own)
    assert right >= 0.9 * 70
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_unclosed_items_do_not_pile_up_in_paths():
    blocks = main_text.read_blocks("<html><body><article><ul>" + "".join(f"<li>item {i}" for i in range(3000)) + "</ul></article>")
    assert [block.text for block in blocks] == [f"item {i}" for i in range(3000)]
    assert max(len(block.path) for block in blocks) == main_text.PATH_TAGS
