"""Store reports checked against plain-Python readings of the same rows."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.functions.columns import fits_exactly
from milepost.plans import store_reports
from milepost.sources.store import has_inexact_numbers, parse_document

YEAR = re.compile(r"[0-9]{4}")


def python_status(con):
    rows = set(con.sql("SELECT doc_id, body FROM tracking_docs").fetchall())
    copies = Counter(doc_id for doc_id, _ in rows)
    out = {}
    for doc_id, body in rows:
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            status, doc = "malformed", None
        elif doc.get("_id") != doc_id or not isinstance(doc.get("_id"), str):
            status = "id_mismatch"
        elif any(YEAR.fullmatch(k) and not isinstance(v, dict) for k, v in doc.items()):
            status = "bad_year"
        elif copies[doc_id] > 1:
            status = "conflict"
        else:
            status = "ok"
        out[(doc_id, body)] = (status, doc)
    return out


def test_read_documents_matches_python(spark, odd_dir, duck_odd, scratch):
    got = Counter()
    for r in store_reports.read_documents(spark, odd_dir, quarantine=scratch + "/q").collect():
        got[(r["doc_id"], r["status"], r["rev"], None if r["years"] is None else tuple(r["years"]),
             None if r["others"] is None else tuple(r["others"]))] += 1
    exp = Counter()
    for (doc_id, _), (status, doc) in python_status(duck_odd).items():
        if doc is None:
            exp[(doc_id, status, None, None, None)] += 1
            continue
        rev = doc.get("_rev")
        years = tuple(sorted(k for k in doc if YEAR.fullmatch(k)))
        others = tuple(sorted(k for k in doc if not YEAR.fullmatch(k) and k not in ("_id", "_rev")))
        exp[(doc_id, status, None if rev is None else str(rev), years, others)] += 1
    assert got == exp
    assert spark.read.parquet(scratch + "/q").count() == sum(n for k, n in exp.items() if k[1] != "ok")


def json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    return {dict: "object", list: "array", str: "string"}[type(v)]


def test_field_types_match_python(spark, odd_dir, duck_odd):
    occurrences, docs = Counter(), defaultdict(set)
    for (doc_id, _), (status, doc) in python_status(duck_odd).items():
        if status != "ok":
            continue
        for year, obj in doc.items():
            if YEAR.fullmatch(year):
                for field, value in obj.items():
                    occurrences[(field, json_type(value))] += 1
                    docs[(field, json_type(value))].add(doc_id)
    got = {(r["field"], r["json_type"]): (r["occurrences"], r["documents"])
           for r in store_reports.store_field_types(spark, odd_dir).collect()}
    assert got == {k: (n, len(docs[k])) for k, n in occurrences.items()}


def test_scan_document_range(spark, odd_dir, duck_odd):
    got = Counter(map(tuple, store_reports.scan_document_range(spark, odd_dir, "200", "3").collect()))
    exp = Counter(duck_odd.sql("SELECT DISTINCT doc_id, body FROM tracking_docs WHERE doc_id BETWEEN '200' AND '3'").fetchall())
    assert got == exp and sum(got.values()) > 0
    assert store_reports.scan_document_range(spark, odd_dir, "3", "200").count() == 0


def test_stored_fields_of_another_json_type_are_null(spark, made_tables):
    # Made-up records with values of the wrong type.
    records = [{"lanes": 3.5, "name": "a"}, {"freeway": True, "abs_pm": True, "lanes": 3.0}, {"versions": [2012], "district": "7"},
               {"geojson": {"type": 5}, "versions": ["2012-01-01", None]}, {"geojson": {"type": "Point", "coordinates": ["1", 2]}},
               {"geojson": {"type": "Point", "coordinates": [1, 2.5], "more": 1}, "abs_pm": 7, "name": 5}]
    folder = made_tables(tracking_docs=[("1", json.dumps({"_id": "1", "2014": {"properties": records}}))])
    got = [{k: v for k, v in r.asDict(recursive=True).items() if v is not None and k not in ("doc_id", "year")}
           for r in store_reports.stored_history(spark, folder).collect()]
    assert got == [{"name": "a"}, {"lanes": 3}, {}, {"versions": ["2012-01-01", None]}, {},
                   {"geojson": {"type": "Point", "crs": None, "coordinates": [1.0, 2.5]}, "abs_pm": 7.0}]


def test_a_record_with_just_the_expected_fields_is_read_at_once_and_alike(spark):
    kind = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in store_reports.STORED_FIELDS.items()))
    record = {name: None for name in store_reports.STORED_FIELDS} | {"name": "A b", "abs_pm": 1.5, "versions": ["2014-01-02"]}
    point = {"type": "Point", "crs": {"type": "name", "properties": {"name": "EPSG:4326"}}, "coordinates": [-117.25, 33]}
    for change, exact in (({"lanes": 3, "geojson": point}, True), ({"lanes": 3_000_000_000}, True), ({"lanes": 3.5}, False),
                          ({"name": 7, "versions": [1]}, False)):
        records = [record | change, record | change | {"other": 1}]
        body = json.dumps({"_id": "1", "2014": {"properties": records}})
        parsed = spark.createDataFrame([(json.dumps(records[0]),)], "r string").select(fits_exactly(F.parse_json("r"), kind))
        assert parsed.first()[0] == exact
        whole, by_field = store_reports.history_in_store(spark.createDataFrame([("1", body)], "doc_id string, body string")).collect()
        assert whole == by_field


def test_a_stored_body_is_parsed_once(spark):
    parsed = spark.createDataFrame([('{"_id":"1"}',)], "body string").select(parse_document(F.col("body")).alias("doc"))
    assert parsed._jdf.queryExecution().analyzed().toString().count("from_json") == 1


def test_inexact_numbers_are_told_from_strings_like_them(spark):
    # Made-up bodies: long numbers stand as values, or only inside strings.
    long = "1" * 39
    bodies = {f'{{"a":{long}}}': True, f'{{"a": [1,\n -{long}]}}': True, '{"a":1.5E+100}': True, '{"a":-2e-300}': True,
              f'{{"a":"b:{long}"}}': False, '{"a":"[1e100]"}': False, '{"a":"\\\",1e100"}': False, '{"a":1e10,"b":0.25}': False}
    rows = spark.createDataFrame([(body,) for body in bodies], "body string")
    assert {r[0]: r[1] for r in rows.select("body", has_inexact_numbers(F.col("body"))).collect()} == bodies
