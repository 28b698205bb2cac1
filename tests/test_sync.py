"""Document merge and sync: a plain-Python brute force, and hand-made stores."""

from __future__ import annotations

import json
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from milepost.sources.store import classify_documents
from tests import expected
from tests.helpers import d, dec

YEAR = re.compile(r"[0-9]{4}")


def canonical(value):
    """JSON value with object keys sorted and record lists in a fixed order."""
    if isinstance(value, dict):
        out = {k: canonical(v) for k, v in value.items()}
        if isinstance(out.get("properties"), list):
            out["properties"] = sorted(out["properties"], key=lambda r: json.dumps(r, sort_keys=True))
        return out
    if isinstance(value, list):
        return [canonical(v) for v in value]
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return float(value)
    return value


def text(value) -> str:
    return json.dumps(canonical(value), sort_keys=True)


def expected_updates(con, since_year=None):
    """Update documents built from the calculated history."""
    docs = defaultdict(dict)
    for r in expected.history(con):
        if r["year"] is None or (since_year is not None and r["year"] < since_year):
            continue
        rec = {k: r[k] for k in ("name", "cal_pm", "abs_pm", "lanes", "freeway", "direction",
                                 "vdstype", "district", "versions")}
        for k in ("latitude_4269", "longitude_4269", "segment_length"):
            rec[k] = None if r[k] is None else str(r[k])
        g = r["geojson"]
        rec["geojson"] = None if g is None else {
            "type": g["type"], "crs": {"type": g["crs"]["type"], "properties": {"name": g["crs"]["properties"]["name"]}},
            "coordinates": [float(c) for c in g["coordinates"]]}
        docs[str(r["id"])].setdefault(str(r["year"]), []).append(rec)
    return docs


def expected_store(con, since_year=None):
    stored = set(con.sql("SELECT doc_id, body FROM tracking_docs").fetchall())
    by_id = defaultdict(list)
    for doc_id, body in stored:
        by_id[doc_id].append(body)
    updates = expected_updates(con, since_year)
    out = Counter()
    for doc_id, bodies in by_id.items():
        for body in bodies:
            try:
                doc = json.loads(body)
            except ValueError:
                doc = None
            valid = (isinstance(doc, dict) and doc.get("_id") == doc_id and len(bodies) == 1
                     and all(isinstance(v, dict) for k, v in doc.items() if YEAR.fullmatch(k)))
            if valid and doc_id in updates:
                for year, props in updates[doc_id].items():
                    doc.setdefault(year, {})["properties"] = props
                out[(doc_id, text(doc))] += 1
            else:
                out[(doc_id, text(json.loads(body)) if doc is not None else body)] += 1
    for doc_id, years in updates.items():
        if doc_id not in by_id:
            new = {"_id": doc_id}
            new.update({y: {"properties": p} for y, p in years.items()})
            out[(doc_id, text(new))] += 1
    return out


def got_store(df):
    out = Counter()
    for doc_id, body in df.select("doc_id", "body").collect():
        try:
            out[(doc_id, text(json.loads(body)))] += 1
        except ValueError:
            out[(doc_id, body)] += 1
    return out


# A made-up store: one document with sibling keys written by other jobs, one
# truncated body, one design document, and a detector with no stored document.
STORE = [
    ("1", json.dumps({"_id": "1", "_rev": "7-abc",
                      "2010": {"properties": [{"stale": True}], "rawdata": "kept", "chain": [1, 2]},
                      "2009": {"properties": [], "vdsdata": "0"}, "note": 5})),
    ("2", '{"_id": "2", "2010": {"properties": ['),
    ("_design/x", json.dumps({"_id": "_design/x", "_rev": "1-a", "views": {}})),
]


def _tables(made_tables):
    return made_tables(
        vds_id_all=[(1, "A", "1.0", 1.0, dec("1.000000"), dec("2.000000")),
                    (2, "B", "2.0", 2.0, None, None), (3, "C", "3.0", 3.0, None, None)],
        vds_versioned=[(1, d("2010-03-01"), 2, dec("1.000")), (1, d("2011-03-01"), 3, dec("1.000")),
                       (2, d("2010-03-01"), 2, dec("1.000")), (3, d("2012-03-01"), 4, dec("2.000"))],
        tracking_docs=STORE)


def test_classify_statuses(spark):
    # Made-up stored rows, one per status.
    rows = [("a", '{"_id": "a", "2001": {}}'), ("b", '{"_id": "x"}'), ("c", '{"_id": "c", "2001": "s"}'),
            ("d", '{"_id": "d", "1": 2}'), ("d", '{"_id": "d", "1": 3}'), ("e", "[1]"), ("f", '{"_rev": 1}'),
            ("a", '{"_id": "a", "2001": {}}')]
    got = {(r["doc_id"], r["status"]) for r in classify_documents(spark.createDataFrame(rows, "doc_id string, body string")).collect()}
    assert got == {("a", "ok"), ("b", "id_mismatch"), ("c", "bad_year"), ("d", "conflict"), ("e", "malformed"),
                   ("f", "id_mismatch")}


def test_record_list_comparison_ignores_number_spelling(spark):
    from milepost.functions.columns import same_record_lists
    pairs = [
        ('[{"abs_pm": 62.267000000000003013, "lanes": 1, "name": "a"}]', '[{"name": "a", "lanes": 1.0, "abs_pm": 62.267}]', True),
        ('[{"lanes": "1"}]', '[{"lanes": 1}]', False),
        ('[{"lanes": 1}, {"lanes": 2}]', '[{"lanes": 2}, {"lanes": 1}]', False),
        ('[{"lanes": 1, "x": null}]', '[{"lanes": 1}]', False),
        ('[{"lanes": 1, "extra": 5}]', '[{"lanes": 1, "extra": 6}]', False),
        ('[]', '[]', True),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string")
    got = [r[0] for r in df.select(same_record_lists(F.parse_json("a"), F.parse_json("b"))).collect()]
    assert got == [want for _, _, want in pairs]


def _two_detectors(made_tables, bodies=()):
    return made_tables(
        vds_id_all=[(1, "A", "1", 1.0, None, None), (2, "B", "2", 2.0, None, None)],
        vds_versioned=[(1, d("2013-05-01"), 2, dec("1.000")), (1, d("2014-05-01"), 3, dec("1.000")),
                       (2, d("2014-05-01"), 4, dec("1.000"))],
        tracking_docs=list(bodies))
