"""One revision per document, and the archive of values that a sync overwrites."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from milepost.functions.columns import plain_decimal
from milepost.plans import archive, revisions
from tests.helpers import assert_same_rows, rows_of

REVISION = re.compile(r"([0-9]+)-(.*)", re.DOTALL)
NUMBERS = ("abs_pm", "freeway", "district")


def revision_of(doc_id, body):
    """Rank of a stored row that counts, else None."""
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict) or doc.get("_id") != doc_id or not isinstance(doc.get("_rev"), str):
        return None
    match = REVISION.fullmatch(doc["_rev"])
    return match and (int(match[1]), match[2], body, doc["_rev"])


def expected_winners(rows) -> Counter:
    by_id = defaultdict(set)
    for doc_id, body in rows:
        if rank := revision_of(doc_id, body):
            by_id[doc_id].add(rank)
    return Counter((doc_id, max(ranks)[3], len({rank[3] for rank in ranks}), max(ranks)[2])
                   for doc_id, ranks in by_id.items())


def both_tables(spark, folder):
    return [tuple(row) for name in ("tracking_docs", "tracking_conflicts")
            for row in spark.read.parquet(f"{folder}/{name}.parquet").select("doc_id", "body").collect()]


def test_revisions_rank_by_number_then_rest_then_body(spark, made_tables):
    def row(doc_id, rev, **more):
        return doc_id, json.dumps({"_id": doc_id, "_rev": rev, **more})

    # Made-up revisions, some of them not of the usual form.
    rows = [row("a", "9-f"), row("a", "10-a"), row("a", "10-a"), row("b", "2-z"), row("b", "2-é"), row("b", "02-a"),
            row("c", "1-a", x=1), row("c", "1-a", x=2), row("d", "x-1"), row("d", 5), ("e", '{"_id": "f", "_rev": "1-a"}'),
            ("g", "[]"), row("h", "1" * 40 + "-a"), row("h", "9" * 39 + "-a"), row("i", "1-a\nb\n")]
    folder = made_tables(tracking_docs=rows[::2], tracking_conflicts=rows[1::2])
    got = rows_of(revisions.resolve_conflicts(spark, folder))
    assert_same_rows(got, expected_winners(rows))
    assert {doc_id: (rev, n) for doc_id, rev, n, _ in got}["a"] == ("10-a", 2)


@pytest.mark.parametrize("number, text", [(62.267, "62.267"), (4.0, "4"), (0.0, "0"), (-0.0001, "-0.0001"), (1.5e20, "150000000000000000000"),
                                          (1.25e-9, "0.00000000125"), (12345678.5, "12345678.5"), (100.0, "100"), (None, None)])
def test_plain_decimals(spark, number, text):
    assert spark.range(1).select(plain_decimal(F.lit(number).cast("double"))).first()[0] == text


def value_text(field, value):
    """Text of a stored value of the right type, else None."""
    if field not in NUMBERS:
        return value if isinstance(value, str) else None
    if isinstance(value, bool) or not isinstance(value, (int, float)) or (field != "abs_pm" and value != int(value)):
        return None
    text = format(Decimal(repr(value)), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def expected_losses(stored, fresh) -> Counter:
    found = Counter()
    for doc_id, update in fresh.items():
        doc = stored.get(doc_id, {})
        for field in archive.LATEST_ONLY:
            new = {year: {value_text(field, record[field]) for record in part["properties"]}
                   for year, part in update.items() if year != "_id"}
            lost = defaultdict(set)
            for year in new.keys() & doc.keys():
                records = doc[year].get("properties")
                for record in records if isinstance(records, list) else []:
                    value = value_text(field, record.get(field)) if isinstance(record, dict) else None
                    if value is not None and value not in new[year]:
                        lost[value].add(int(year))
            after = tuple(sorted(set().union(*new.values()) - {None}))
            found.update((doc_id, field, value, tuple(sorted(years)), after) for value, years in lost.items())
    return found


def test_the_archive_keeps_what_earlier_runs_found(spark, scratch):
    schema = "doc_id string, field string, value string, years array<int>, replaced_by array<string>"
    for rows in ([("1", "name", "old", [2012], ["new"])], [("1", "name", "old", [2012, 2013], ["newer"])], []):
        archive.add_to_archive(spark.createDataFrame(rows, schema), scratch)
    assert rows_of(archive.read_archive(spark, scratch)) == Counter(
        [("1", "name", "old", 2012, ("new",)), ("1", "name", "old", 2013, ("newer",))])
