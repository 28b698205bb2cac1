"""Batch numbering: exact, gap-free and independent of partitioning."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from milepost.operators.batches import assign_batches, batch_payloads, number_rows


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_1001_documents_make_batches_of_500_500_and_1(spark, partitions):
    ids = list(range(5000, 5000 + 2 * 1001, 2))
    df = spark.createDataFrame([(i, str(i), json.dumps({"_id": str(i)})) for i in reversed(ids)],
                               "id bigint, doc_id string, body string").repartition(partitions)
    batched = assign_batches(spark, df, "id", 500)
    rows = sorted(batched.collect(), key=lambda r: r["id"])
    assert [r["number"] for r in rows] == list(range(1001))
    assert [r["batch"] for r in rows] == [n // 500 for n in range(1001)]
    sizes = {r["batch"]: r["documents"] for r in batch_payloads(batched).collect()}
    assert sizes == {0: 500, 1: 500, 2: 1}


def test_payload_is_a_docs_request_in_number_order(spark):
    df = spark.createDataFrame([(i, str(i), json.dumps({"_id": str(i)})) for i in (9, 3, 7)],
                               "id bigint, doc_id string, body string")
    payloads = batch_payloads(assign_batches(spark, df, "id", 2)).orderBy("batch").collect()
    assert [json.loads(p["payload"]) for p in payloads] == [
        {"docs": [{"_id": "3"}, {"_id": "7"}]}, {"docs": [{"_id": "9"}]}]


def test_numbering_an_empty_table(spark):
    df = spark.createDataFrame([], "id bigint")
    assert number_rows(spark, df, "id").count() == 0


def test_batch_size_must_be_positive(spark):
    df = spark.createDataFrame([(1,)], "id bigint")
    with pytest.raises(ValueError):
        assign_batches(spark, df, "id", 0)
    assert df.select(F.lit(1)).count() == 1


def test_documents_are_shuffled_once_on_their_way_into_batches(spark):
    df = spark.range(2000).selectExpr("id", "string(id) AS doc_id", "string(id) AS body")
    payloads = batch_payloads(assign_batches(spark, df, "id", 7))
    assert payloads._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {r["batch"]: r["documents"] for r in payloads.collect()} == {n: 7 for n in range(285)} | {285: 5}
