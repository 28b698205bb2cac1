"""The table of encoded units keeps its results whatever it forgets."""

from __future__ import annotations

import numpy as np

from milepost.llm.unit_table import UnitTable


def _lengths(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Stand-in for a tokenizer: a word's character codes."""
    return np.array([ord(c) for word in words for c in word]), np.array([len(word) for word in words])


def test_forgetting_changes_no_result_and_keeps_what_recurs():
    table, asked = UnitTable(str.split, lambda units: asked.extend(units) or _lengths(units), limit=20), []
    for run in range(30):
        texts = [f"often again new{run} other{run}", "", f"often once{run} x{run} y{run}"]
        for values, sizes in table.encode(texts):
            assert sizes.tolist() == [len("".join(text.split())) for text in texts]
            assert "".join(map(chr, values)) == "".join("".join(text.split()) for text in texts)
        assert len(table._place) <= 20 + 7
    assert asked.count("often") == asked.count("again") == 1


def test_at_most_half_of_the_limit_stays():
    table = UnitTable(str.split, _lengths, limit=10)
    many = " ".join(f"w{i}" for i in range(40))
    for _ in range(4):
        (values, sizes), = table.encode([many + " " + many])
        assert sizes.tolist() == [2 * len(many.replace(" ", ""))]
    table._forget()
    assert len(table._place) == 5
