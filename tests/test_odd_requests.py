"""Requests, results, pages and files that break the usual form; all rows are made up for these tests."""

import json

import pytest
from pyspark.sql import functions as F

from rowscore.operators.requests import conform_report, constraint_report, defaults_report, score_outcomes
from rowscore.operators.steps import generate_rows, map_rows
from rowscore.operators.validation import bind_requests
from rowscore.sources.results import ingest_results

BIG = "1" * 45


@pytest.fixture(scope="module")
def bound(spark):
    schema = json.dumps([{"name": n, "type": "integer", "required": True} for n in "ab"])
    models = spark.createDataFrame([("m1", "o/adder", "adder", schema)], "model_id string, name string, family string, input_schema string")
    aliases = spark.createDataFrame([], "alias string, model_id string")
    one = '{"type":"integer","value":1}'
    lists = {"bare": "[5,7]", "mixed": f"[{one},7]", "big": f'[{one},{{"type":"integer","value":{BIG}}}]', "good": f"[{one},{one}]", "text": '[5,"a"]'}
    rows = spark.createDataFrame([(k, "m1", v) for k, v in lists.items()], "run_id string, target string, inputs string")
    requests = rows.select("run_id", F.current_timestamp().alias("received_at"), "target", "inputs", F.lit(False).alias("async_run"), F.lit(None).cast("string").alias("callback_url"))
    return bind_requests(requests, models, aliases).cache()


def test_malformed_elements_never_pass(bound):
    got = {r.run_id: (r.outcome, r.reason, r.n_inputs) for r in score_outcomes(bound).collect()}
    assert got == {
        "bare": ("input_error", "missing", 2), "mixed": ("input_error", "missing", 2), "text": ("input_error", "missing", 2),
        "big": ("input_error", "type", 2), "good": ("success", None, 2),
    }


def test_an_integer_of_any_size_is_an_integer(bound):
    got = {r.run_id: (r.ok, r.bad_field, r.bad_kind) for r in conform_report(bound).collect()}
    assert got["big"] == (False, "b", "integer")
    assert got["bare"] == got["good"] == (True, None, None)


def test_inputs_are_judged_exactly(spark):
    fields = [{"name": "list", "type": "array", "required": False}, {"name": "even", "type": "integer", "required": False, "multiple_of": 2, "le": 9007199254740996}]
    schema = json.dumps([
        {"name": "text", "type": "string", "required": True}, {"name": "note", "type": "string", "required": False},
        {"name": "params", "type": "dictionary", "required": True, "fields": fields},
    ])
    models = spark.createDataFrame([("m1", "o/n", "other", schema)], "model_id string, name string, family string, input_schema string")
    aliases = spark.createDataFrame([], "alias string, model_id string")
    text, note = '{"type":"string","value":"x"}', '{"type":"string","value":"y"}'
    file, params = '{"type":"file","value":null,"file_url":"http://x/a"}', '{"type":"dictionary","value":%s}'
    lists = {
        "scalar": f"[{text},5,{params % '{}'}]", "null": f"[{text},null,{params % '{}'}]", "file": f"[{file},{note},{params % '{}'}]",
        "nan": f"[{text},{note},{params % '{"list":[NaN,{"a b":[-Infinity,"NaN"]},1]}'}]",
        "odd": f"[{text},{note},{params % '{"even":9007199254740993}'}]", "even": f"[{text},{note},{params % '{"even":9007199254740994}'}]",
        "above": f"[{text},{note},{params % '{"even":9007199254740998}'}]",
    }
    rows = spark.createDataFrame([(k, "m1", v) for k, v in lists.items()], "run_id string, target string, inputs string")
    checked = bind_requests(rows.selectExpr("*", "timestamp'2026-03-01' received_at", "false async_run", "string(null) callback_url"), models, aliases).cache()
    assert {r.run_id: r.reason for r in score_outcomes(checked).collect()} == {
        "scalar": "missing", "null": "missing", "file": "missing", "nan": None, "odd": "constraint", "even": None, "above": "constraint",
    }
    states = {(r.run_id, r.field): (r.state, r.value) for r in defaults_report(checked).collect()}
    assert states["scalar", "note"] == states["null", "note"] == states["file", "text"] == ("missing", None)
    assert states["nan", "params.list"] == ("given", '[NaN,{"a b":[-Infinity,"NaN"]},1]')
    assert {(r.run_id, r.field): r.failures for r in constraint_report(checked).collect()} == {("odd", "params.even"): ["multiple_of"], ("above", "params.even"): ["le"]}


def test_results_with_a_scalar_output_still_list_their_files(spark):
    outputs = '[3,{"type":"file","value":null,"file":{"name":"a","path":"p","url":"http://x/a.png","size":4}}]'
    rows = spark.createDataFrame([("r", 1.0, 1.0, outputs, None)], "run_id string, created_at double, updated_at double, outputs string, error struct<type:string,message:string,traceback:string>")
    r = ingest_results(rows).first()
    assert (r.n_outputs, r.output_types, r.file_urls, r.bad_outputs) == (2, [None, "file"], ["http://x/a.png"], False)


def test_integers_beside_nulls_stay_exact(spark):
    exact = 2**53 + 1
    rows = spark.createDataFrame([(1, exact), (2, None)], "id int, v long").coalesce(1)
    got = {r.id: r.out for r in map_rows(rows, str, ["v"], [("out", "string")]).collect()}
    assert got == {1: str(exact), 2: "None"}
    steps = generate_rows(rows, lambda v: iter([str(v)]), ["v"], "string", ["id"])
    assert {r.id: r.item for r in steps.collect()} == got
