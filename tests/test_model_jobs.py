"""Composed model jobs: shape and invariants of their output on the shared tables."""

import os
from collections import defaultdict

import pytest
from rowscore.plans import examples


def test_sentiment_scoring_ranks_three_labels(spark, data_dir):
    rows = examples.sentiment_scoring(spark, os.path.join(data_dir, "sf0.01")).collect()
    per_run = defaultdict(list)
    for r in rows:
        per_run[r.run_id].append(r)
    assert per_run
    for run_rows in per_run.values():
        assert sorted(r.rank for r in run_rows) == [0, 1, 2]
        assert sorted(r.label for r in run_rows) == ["negative", "neutral", "positive"]
        ordered = sorted(run_rows, key=lambda r: r.rank)
        assert all(a.score >= b.score for a, b in zip(ordered, ordered[1:]))
        assert abs(sum(r.score for r in run_rows) - 1.0) < 2e-4


def test_chat_completion_replies_or_errors(spark, data_dir):
    rows = examples.chat_completion(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert rows
    for r in rows:
        assert (r.reply is None) == (r.error_type == "input_error")


def _prompt(dialog, system):
    """One dialog's prompt by the rules in plain words, or None if it is refused."""
    if not isinstance(dialog, list) or any(not isinstance(m, dict) or not all(isinstance(m.get(k), str) for k in ("role", "content")) for m in dialog):
        return None
    first = {"role": "system", "content": "Answer briefly." if system is None else system}
    (head, *rest) = dialog if dialog and dialog[0]["role"] == "system" else [first, *dialog]
    if len(rest) % 2 == 0 or any(m["role"] != ("assistant" if i % 2 else "user") for i, m in enumerate(rest)):
        return None
    texts = [m["content"] for m in rest]
    texts[0] = f"<<SYS>>\n{head['content']}\n<</SYS>>\n\n{texts[0]}"
    texts = [t.strip() for t in texts]
    return [f"[INST] {a} [/INST] {b} " for a, b in zip(texts[:-1:2], texts[1::2])] + [f"[INST] {texts[-1]} [/INST]"]


def test_reordered_dialogs_reorder_replies(spark):
    import json

    from rowscore.plans.requests import bind_requests

    # Made-up chat turns; the last three requests each hold a dialog that can't be answered.
    dialogs = [[{"role": "user", "content": f"Topic{i} is what I ask about."}] for i in range(3)]
    bad = [[], "text", [{"role": "user", "content": 5}]]
    lists = [dialogs, dialogs[::-1], [], *([dialogs[0], b] for b in bad)]
    schema = '[{"name":"dialogs","type":"array","required":true},{"name":"params","type":"dictionary","required":true,"fields":[{"name":"max_new_tokens","type":"integer","required":false,"default":100},{"name":"default_system_prompt","type":"string","required":false,"default":null}]}]'
    models = spark.createDataFrame([("m", "o/n", "chat", schema)], "model_id string, name string, family string, input_schema string")
    aliases = spark.createDataFrame([], "alias string, model_id string")
    rows = [(str(i), "m", json.dumps([{"type": "array", "value": d}, {"type": "dictionary", "value": {"max_new_tokens": 3}}])) for i, d in enumerate(lists)]
    requests = spark.createDataFrame(rows, "run_id string, target string, inputs string").selectExpr("*", "timestamp'2026-03-01' received_at", "false async_run", "string(null) callback_url")
    out = examples.answer_all(examples.chat_prompts(bind_requests(requests, models, aliases)), "echo-generator", examples.load_echo_generator,
                              examples.answer_batch, "prompts", ["max_new_tokens"], ["run_id", "input_error"])
    got = {r.run_id: r for r in out.collect()}
    assert got["0"].replies == got["1"].replies[::-1] and len(set(got["0"].replies)) == 3
    assert got["2"].replies == [] and got["2"].input_error is None
    assert all(got[i].replies is None and got[i].input_error == "input_error" for i in "345")


def test_score_request_log_writes_results_rejects_and_counts(spark, data_dir, scratch_dir):
    import json

    from rowscore.plans.requests import score_request_log, score_requests

    root = os.path.join(data_dir, "odd")
    out = os.path.join(scratch_dir, "scoring")
    counts = {(r.outcome, r.status): r.n_runs for r in score_request_log(
        spark, os.path.join(root, "run_requests.parquet"), root, out).collect()}
    want = {r.run_id: r for r in score_requests(spark, root).collect()}
    lines = [json.loads(r.value) for r in spark.read.text(os.path.join(out, "results")).collect()]
    assert sorted(x["run_id"] for x in lines) == sorted(want)
    for x in lines:
        w = want[x["run_id"]]
        if w.outcome == "success":
            assert x["error"] is None and isinstance(x["outputs"], list)
        else:
            assert x["outputs"] is None and x["error"] == {"type": "input_error", "message": w.reason, "traceback": None}
    rejected = {r.run_id: r.reason for r in spark.read.parquet(os.path.join(out, "rejected")).collect()}
    assert rejected == {k: v.reason for k, v in want.items() if v.outcome != "success"}
    assert sum(counts.values()) == len(want)
    assert counts.get(("input_error", 400), 0) == len(rejected)


def test_read_request_log_from_json_lines(spark, scratch_dir):
    import json

    from rowscore.plans.requests import read_request_log

    path = os.path.join(scratch_dir, "requests.jsonl")
    # Made-up request lines for the test, one with an extra key and one truncated.
    with open(path, "w") as f:
        f.write(json.dumps({"run_id": "r1", "received_at": "2026-03-01T10:00:00Z", "target": "m1",
                            "inputs": "[]", "async_run": False, "callback_url": None, "extra": 1}) + "\n")
        f.write('{"run_id": "r2", "received_at": "2026-03-01T10:00:01Z", "target": "m1", "inp\n')
    df = read_request_log(spark, path)
    assert df.columns == ["run_id", "received_at", "target", "inputs", "async_run", "callback_url"]
    rows = {r.run_id: r for r in df.collect()}
    assert rows["r1"].inputs == "[]" and rows["r1"].async_run is False


def test_dedupe_request_table(spark, data_dir, scratch_dir):
    from rowscore.plans.requests import dedupe_request_table, dedupe_requests

    root = os.path.join(data_dir, "odd")
    written = dedupe_request_table(spark, os.path.join(root, "run_requests.parquet"), scratch_dir)
    assert sorted(tuple(r) for r in written.collect()) == sorted(tuple(r) for r in dedupe_requests(spark, root).collect())
