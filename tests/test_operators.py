"""Operators on small rows built here, including odd ones (nulls, repeats, bad JSON)."""

import datetime as dt

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowscore.errors import STARTUP_ERROR, STEP_ERROR
from rowscore.operators import media, ranking, run_states, steps
from rowscore.operators.requests import constraint_report, defaults_report, score_outcomes
from rowscore.operators.validation import bind_requests
from rowscore.sources.requests import decode_inputs, encode_requests
from rowscore.streaming import stateful


def _models(spark, schema_json, family="adder"):
    return spark.createDataFrame([("m1", family, schema_json, [])], "model_id string, family string, input_schema string, gpus array<struct<name:string,vram_total_mb:bigint>>")


def _aliases(spark):
    return spark.createDataFrame([("a1", "me/add:v1", "m1", None)], "alias_id string, alias string, model_id string, locked boolean")


ADDER = '[{"name":"first","type":"integer","required":true},{"name":"second","type":"integer","required":true}]'


def _requests(spark, rows):
    t = dt.datetime(2026, 3, 1)
    return spark.createDataFrame(
        [(rid, t, target, inputs, False, None) for rid, target, inputs in rows],
        "run_id string, received_at timestamp, target string, inputs string, async_run boolean, callback_url string",
    )


def test_request_reasons(spark):
    reqs = _requests(spark, [
        ("ok", "m1", '[{"type":"integer","value":5},{"type":"integer","value":4}]'),
        ("alias", "me/add:v1", '[{"type":"integer","value":5},{"type":"integer","value":10}]'),
        ("arity", "m1", '[{"type":"integer","value":5}]'),
        ("string", "m1", '[{"type":"integer","value":"128"},{"type":"integer","value":1}]'),
        ("float", "m1", '[{"type":"integer","value":1.0},{"type":"integer","value":1}]'),
        ("bool", "m1", '[{"type":"integer","value":true},{"type":"integer","value":1}]'),
        ("big", "m1", '[{"type":"integer","value":123456789012345678901},{"type":"integer","value":1}]'),
        ("truncated", "m1", '[{"type":"integer","value":5},'),
        ("unknown", "M1 ", '[]'),
        ("missing", "m1", '[{"type":"integer","value":null},{"type":"integer","value":1}]'),
    ])
    got = {r.run_id: (r.outcome, r.status, r.reason) for r in score_outcomes(bind_requests(reqs, _models(spark, ADDER), _aliases(spark))).collect()}
    assert got["ok"] == ("success", 200, None)
    assert got["alias"] == ("success", 200, None)
    assert got["arity"] == ("input_error", 400, "arity")
    for rid in ("string", "float", "bool", "big"):
        assert got[rid][2] == "type", rid
    assert got["truncated"][2] == "bad_json"
    assert got["unknown"][2] == "unknown_target"
    assert got["missing"][2] == "missing"


def test_defaults_and_constraints(spark):
    schema = ('[{"name":"params","type":"dictionary","required":true,"fields":['
              '{"name":"k","type":"integer","required":false,"default":1},'
              '{"name":"w","type":"integer","required":false,"ge":64,"le":1024,"multiple_of":64},'
              '{"name":"g","type":"fp","required":false,"max_digits":4,"decimal_places":1},'
              '{"name":"r","type":"integer","required":true}]}]')
    reqs = _requests(spark, [
        ("a", "m1", '[{"type":"dictionary","value":{"r":1,"z":9}}]'),
        ("b", "m1", '[{"type":"dictionary","value":{"k":null,"r":1,"w":100,"g":-12.5}}]'),
        ("c", "m1", '[{"type":"dictionary","value":{"w":63,"g":1.25}}]'),
        ("d", "m1", '[{"type":"dictionary","value":{"r":1,"w":1024,"g":12.5}}]'),
    ])
    bound = bind_requests(reqs, _models(spark, schema), _aliases(spark))
    states = {(r.run_id, r.field): (r.state, r.value) for r in defaults_report(bound).collect()}
    assert states[("a", "params.k")] == ("default", "1")
    assert states[("a", "params.r")] == ("given", "1")
    assert ("a", "params.z") not in states
    assert states[("b", "params.k")] == ("null", None)
    assert states[("c", "params.r")] == ("missing", None)
    fails = {(r.run_id, r.field): (r.first, list(r.failures)) for r in constraint_report(bound).collect()}
    assert fails[("b", "params.w")] == ("multiple_of", ["multiple_of"])
    assert fails[("b", "params.g")] == ("max_digits", ["max_digits"])
    assert fails[("c", "params.w")] == ("ge", ["ge", "multiple_of"])
    assert fails[("c", "params.g")] == ("decimal_places", ["decimal_places"])
    assert not any(k[0] == "d" for k in fails)


def test_encode_decode_round_trip(spark):
    df = spark.createDataFrame([(1, 7, "click", 2.5, '{"k": 3}'), (2, None, None, None, "not json")],
                               "id long, user_id long, event_type string, value double, props string")
    enc = encode_requests(df, [("user_id", "integer"), ("event_type", "string"), ("value", "fp"), ("props", "dictionary")], keep=["id"])
    dec = decode_inputs(enc).select("id", F.transform("elems", lambda e: e["type"]).alias("tags")).collect()
    tags = {r.id: list(r.tags) for r in dec}
    assert tags[1] == ["integer", "string", "fp", "dictionary"]
    assert tags[2] == ["none", "none", "none", "string"]


def test_try_map_rows_isolates_failures(spark):
    df = spark.createDataFrame([(1, 5), (2, -5), (3, None)], "id long, x long")

    def only_positive(x):
        if x is None or x < 0:
            raise ValueError("I can only sum positive integers")
        return x * 2

    got = {r.id: r for r in steps.try_map_rows(df, only_positive, ["x"], [("y", "bigint")], keep=["id"]).collect()}
    assert got[1].y == 10 and got[1].error_type is None
    assert got[2].y is None and got[2].error_type == STEP_ERROR
    assert got[2].message == "ValueError('I can only sum positive integers')"
    assert "Traceback" in got[2].traceback


def test_map_rows_tuple_and_wrong_arity(spark):
    df = spark.createDataFrame([(1, "test")], "id long, s string")
    ok = steps.map_rows(df, lambda s: (s, 1), ["s"], [("a", "string"), ("b", "int")], keep=["id"]).collect()[0]
    assert (ok.a, ok.b, ok.error_type) == ("test", 1, None)
    bad = steps.map_rows(df, lambda s: (s,), ["s"], [("a", "string"), ("b", "int")], keep=["id"]).collect()[0]
    assert bad.error_type == STEP_ERROR


def test_score_reports_load_failure(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0])], "id long, e array<double>")

    def broken():
        raise RuntimeError("no weights")

    r = steps.score(df, "broken-model", broken, lambda m, f: f, ["e"], [("s", "double")], keep=["id"]).collect()[0]
    assert r.s is None and r.error_type == STARTUP_ERROR


def test_generate_rows_stops_at_failure(spark):
    df = spark.createDataFrame([(1, "a b 3 c"), (2, None), (3, "x")], "id long, t string")

    def words(t):
        if t is None:
            return
        for w in t.split(" "):
            if w.isdigit():
                raise ValueError("digit")
            yield w

    got = sorted((r.id, r.step, r.item, r.error_type) for r in steps.generate_rows(df, words, ["t"], "string", ["id"]).collect())
    assert got == [(1, 0, "a", None), (1, 1, "b", None), (1, 2, None, STEP_ERROR), (3, 0, "x", None)]


def test_rank_labels_softmax(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, [1001.0, 1002.0, 1003.0]), (3, [1.0, None, 2.0])], "id long, x array<double>")
    got = {(r.id, r.rank): (r.label, r.score) for r in ranking.rank_labels(df, F.col("x"), ["negative", "neutral", "positive"], "id").collect()}
    assert [got[(1, i)] for i in range(3)] == [("positive", 0.6652), ("neutral", 0.2447), ("negative", 0.09)]
    assert [got[(2, i)] for i in range(3)] == [got[(1, i)] for i in range(3)]
    assert not any(k[0] == 3 for k in got)


def test_paginate_and_positions(spark):
    df = spark.createDataFrame([(f"a{i:02d}",) for i in range(25)], "name string")
    page = ranking.paginate(df, ["name"], skip=20, limit=10).collect()
    assert [r.position for r in page] == [20, 21, 22, 23, 24]
    assert {(r.total, r.page, r.pages) for r in page} == {(25, 3, 3)}
    pos = ranking.with_global_position(df, [F.col("name")]).collect()
    assert sorted((r.name, r.position) for r in pos) == [(f"a{i:02d}", i) for i in range(25)]


def test_deep_page_matches_top_k_page(spark, monkeypatch):
    df = spark.createDataFrame([(f"n{i % 7}", i) for i in range(300)], "name string, id int").repartition(5)
    shallow = [tuple(r) for r in ranking.paginate(df, ["name", "id"], skip=120, limit=50).collect()]
    monkeypatch.setattr(ranking, "TOP_K_DEPTH", 10)
    deep = [tuple(r) for r in ranking.paginate(df, ["name", "id"], skip=120, limit=50).collect()]
    assert sorted(deep) == sorted(shallow) and len(deep) == 50
    assert [r[0] for r in sorted(deep)] == list(range(120, 170))


def test_fit_geometry_and_mask(spark):
    df = spark.createDataFrame([(800, 400), (400, 800), (512, 512)], "w int, h int")
    g = [tuple(r.g) for r in df.select(media.fit_geometry(F.col("w"), F.col("h")).alias("g")).collect()]
    assert g[0] == (512, 256, 256, 128, 0)
    assert g[1] == (256, 512, 256, 0, 128)
    assert g[2] == (512, 512, 512, 0, 0)
    img = spark.createDataFrame([((1, 2, 3, bytes([79, 200, 200, 80, 80, 80])),)], f"image {media.IMAGE_TYPE.simpleString()}")
    assert img.select(media.sketch_mask(F.col("image")).alias("m")).collect()[0].m == "10"


def test_pixels_come_back_a_few_images_at_a_time():
    small = pd.DataFrame({"height": 1, "width": 1, "channels": 3, "data": [bytes(3)] * 100})
    fits = pd.DataFrame({"new_w": 4, "new_h": 4, "side": 4, "crop_x": 0, "crop_y": 0}, index=range(100))
    parts = list(media._fit_pixels.func(iter([(small, fits)])))
    assert [len(p) for p in parts] == [32, 32, 32, 4] and parts[3]["data"].tolist() == [bytes(48)] * 4


def test_files_are_decoded_a_few_at_a_time():
    parts = list(media._decode_udf.func(iter([pd.Series([b"P5 1 1 255 " + bytes([i]) for i in range(100)])])))
    assert [len(p) for p in parts] == [32, 32, 32, 4]
    assert [d for p in parts for d in p["data"]] == [bytes([i]) for i in range(100)]


def test_new_runs_of_a_request_stream_are_found_without_python(spark, scratch_dir):
    reqs = _requests(spark, [("a", "m2", "[2]"), ("a", "m1", "[1]"), ("b", "m1", "[3]")])
    marked = stateful.marked_copies(reqs)
    assert {(r.run_id, r.inputs) for r in stateful.first_copies(marked).collect()} == {("a", "[1]"), ("b", "[3]")}
    seen_before = marked.where("not (is_new and run_id = 'a')")
    assert [r.run_id for r in stateful.first_copies(seen_before).collect()] == ["b"]

    reqs.write.parquet(f"{scratch_dir}/requests")
    stream = stateful.marked_copies(spark.readStream.schema(reqs.schema).parquet(f"{scratch_dir}/requests"))
    query = stream.writeStream.format("noop").option("checkpointLocation", f"{scratch_dir}/state").trigger(availableNow=True).start()
    query.awaitTermination()
    assert "Python" not in (plan := query._jsq.explainInternal(False)) and "Pandas" not in plan
    assert len(query.lastProgress["sources"]) == 1


def test_run_status_and_timeouts(spark):
    t0 = dt.datetime(2026, 3, 1)
    rows = [("a", "created", t0, 1), ("a", "completed", t0 + dt.timedelta(seconds=20), 2),
            ("b", "running", t0, 3), ("c", "zzz", t0, 4), ("c", "zzz", t0, 4),
            ("z", "created", t0 + dt.timedelta(seconds=301), 5)]
    df = spark.createDataFrame(rows, "run_id string, new_state string, time timestamp, seq long")
    status = {r.run_id: (r.current_state, r.is_terminal, r.n_events) for r in run_states.track_run_states(df).collect()}
    assert status["a"] == ("completed", True, 2)
    assert status["c"] == ("unknown", False, 1)
    done = {r.run_id: r.final_state for r in run_states.poll_run_completion(df, 300).collect()}
    assert done == {"a": "completed", "b": "timeout", "c": "timeout"}


def test_onnx_models_take_whole_vectors(spark, data_dir):
    import numpy as np
    import onnxruntime as ort

    from rowscore.operators.steps import score_onnx

    models = {r.model_file: bytes(r.content) for r in spark.read.parquet(f"{data_dir}/sf0.01/exported_models.parquet").collect()}
    vectors = [[i / 64 for i in range(64)], [i / 64 for i in range(63)] + [9.0], [0.5] * 63, [0.5] * 65, None, [None] * 64]
    df = spark.createDataFrame(list(enumerate(vectors)), "id int, v array<float>")
    got = {(r.id, r.model_file): r for r in score_onnx(df, models, {"features": "v"}, ["probabilities", "energy"], ["id"]).collect()}
    assert len(got) == len(vectors) * len(models)
    for (i, name), row in got.items():
        if i > 1:
            assert (row.error_type, row.probabilities, row.energy) == ("input_error", None, None)
            continue
        want = ort.InferenceSession(models[name]).run(["probabilities", "energy"], {"features": np.array([vectors[i]], np.float32)})
        assert row.error_type is None
        assert np.allclose(row.probabilities, want[0][0], atol=1e-5) and np.allclose(row.energy, want[1][0], rtol=1e-4)


def test_streamed_outputs_advance_together(spark):
    from rowscore.operators import steps

    def run(case):
        # Made-up outputs: two streams of different length beside a fixed text.
        def failing():
            yield 1
            raise Exception("dummy error")

        numbers = {"whole": lambda: iter([1, 2, 3, 4]), "fails": failing, "long": lambda: iter(range(25_000))}[case]
        return numbers(), "static output", iter(["hello", "world"])

    rows = spark.createDataFrame([("whole",), ("fails",), ("long",), ("unknown",)], "case string").coalesce(1)
    out = steps.stream_outputs(rows, run, ["case"], [("n", "int"), ("fixed", "string"), ("word", "string")], ["case"])
    got = {}
    for r in out.orderBy("case", "step").collect():
        got.setdefault(r.case, []).append(tuple(r)[1:])
    assert got["whole"] == [(i, i + 1, "static output", w, None, None) for i, w in enumerate(["hello", "world", None, None])]
    assert got["fails"] == [(0, 1, "static output", "hello", None, None), (1, None, None, None, STEP_ERROR, "Exception('dummy error')")]
    assert [(s, n) for s, n, *_ in got["long"]] == [(i, i) for i in range(25_000)]
    assert got["unknown"] == [(0, None, None, None, STEP_ERROR, "KeyError('unknown')")]
