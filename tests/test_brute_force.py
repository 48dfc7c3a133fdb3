"""Jobs without reference SQL against plain-Python statements of their rules."""

import os

import duckdb
import pytest

from rowscore.errors import STEP_ERROR
from rowscore.plans import requests
from tests import brute_force


def _rows(root, sql):
    con = duckdb.connect()
    cur = con.execute(sql.replace("{root}", root))
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_score_requests_reasons(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    kept = _rows(root, """
        SELECT run_id, target, inputs FROM (
          SELECT *, row_number() OVER (PARTITION BY run_id
                   ORDER BY received_at, inputs, async_run, callback_url NULLS FIRST, target) AS rn
          FROM read_parquet('{root}/run_requests.parquet')) WHERE rn = 1""")
    models = {r["model_id"]: r["input_schema"] for r in _rows(root, "SELECT model_id, input_schema FROM read_parquet('{root}/models.parquet')")}
    via_alias = {}
    for r in _rows(root, "SELECT alias, model_id FROM read_parquet('{root}/aliases.parquet') ORDER BY model_id"):
        if r["model_id"] in models:
            via_alias.setdefault(r["alias"], r["model_id"])
    want = {}
    for r in kept:
        mid = r["target"] if r["target"] in models else via_alias.get(r["target"])
        want[r["run_id"]] = brute_force.request_reason(models.get(mid), r["inputs"])
    got = {r.run_id: r.reason for r in requests.score_requests(spark, root).collect()}
    diff = {k: (got.get(k), want[k]) for k in want if got.get(k) != want[k]}
    assert len(got) == len(want)
    assert not diff, f"{len(diff)} runs differ, e.g. {list(diff.items())[:5]}"


def _clean_by_hand(s):
    import re

    words = [w for w in re.split(r"(\s+)", s)]
    s = "".join("" if re.match(r"(https?://|www\.)", w) else w for w in words)
    s = re.sub(r"@[A-Za-z0-9_]+", "", s)
    s = re.sub(r"\\[ntr]", "", s)
    s = "".join(ch for ch in s if ord(ch) >= 32)
    s = " ".join("" if w in ("RT", "FAV") else w for w in s.split(" "))
    return re.sub(r"\s+", " ", s).strip(" ")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_text_by_hand(spark, data_dir, folder):
    import json

    from rowscore.plans.requests import clean_text, dedupe_requests

    root = os.path.join(data_dir, folder)
    got = {r.run_id: r.text for r in clean_text(spark, root).collect()}
    kept = {r.run_id: r.inputs for r in dedupe_requests(spark, root).collect() if r.run_id in got}
    assert got
    for run_id, text in got.items():
        raw = json.loads(kept[run_id])[0]["value"]
        assert text == _clean_by_hand(raw), (raw, text)


def _cat(*parts):
    return None if any(p is None for p in parts) else "".join(parts)


def _strip(s):
    return None if s is None else s.strip()


def _segments_by_hand(turns):
    def key(t):
        return tuple((v is not None, v) for v in t)

    msgs = [(role, text) for _, role, text in sorted(turns, key=key)]
    if not msgs or msgs[0][0] != "system":
        msgs = [("system", "Answer briefly.")] + msgs
    if len(msgs) < 2:
        return None
    rest = [(msgs[1][0], _cat("<<SYS>>\n", msgs[0][1], "\n<</SYS>>\n\n", msgs[1][1]))] + msgs[2:]
    roles = [r for r, _ in rest]
    if not all(r == ("user" if i % 2 == 0 else "assistant") for i, r in enumerate(roles)) or roles[-1] != "user":
        return None
    segs = [_cat("[INST] ", _strip(rest[i][1]), " [/INST] ", _strip(rest[i + 1][1]), " ") for i in range(0, len(rest) - 1, 2)]
    return segs + [_cat("[INST] ", _strip(rest[-1][1]), " [/INST]")]


_CJK = ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x2A6DF), (0x2A700, 0x2B81F),
        (0x2B820, 0x2CEAF), (0x2F800, 0x2FA1F))


def _segment_by_hand(pieces):
    b, p, out = "", 0, []
    for piece in pieces:
        b += piece
        if b.endswith((".", "!", "?")):
            out.append(b[p:] + " ")
            b, p = "", 0
        elif b and any(lo <= ord(b[-1]) <= hi for lo, hi in _CJK):
            out.append(b[p:])
            p = len(b)
        else:
            cut = b.rfind(" ") + 1
            e = b[p:cut] if cut > p else ""
            out.append(e)
            p += len(e)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encoded_requests_decode_back(spark, data_dir, folder):
    import json
    from collections import Counter

    from rowscore.plans.examples import encode_requests

    root = os.path.join(data_dir, folder)

    def expect(r):
        props = None
        if r["props"] is not None:
            try:
                parsed = json.loads(r["props"])
            except ValueError:
                parsed = None
            props = {"type": "dictionary", "value": parsed} if isinstance(parsed, dict) else {"type": "string", "value": r["props"]}
        cols = [("integer", r["user_id"]), ("string", r["event_type"]), ("fp", r["value"])]
        items = [{"type": "none", "value": None} if v is None else {"type": t, "value": v} for t, v in cols]
        items.append(props or {"type": "none", "value": None})
        return r["event_id"], json.dumps(items, sort_keys=True)

    want = Counter(expect(r) for r in _rows(root, "SELECT event_id, user_id, event_type, value, props FROM read_parquet('{root}/events.parquet')"))
    got = Counter((r.event_id, json.dumps(json.loads(r.inputs), sort_keys=True)) for r in encode_requests(spark, root).collect())
    assert got == want


def _records_by_hand(root):
    import json

    per_run = {}
    for r in _rows(root, "SELECT DISTINCT run_id, seq, fragment, is_last FROM read_parquet('{root}/response_fragments.parquet')"):
        per_run.setdefault(r["run_id"], []).append((r["seq"], r["fragment"], r["is_last"]))
    out = {}
    for run_id, fs in per_run.items():
        fs.sort(key=lambda f: f[0])
        seen, text = set(), ""
        for seq, frag, _ in fs:
            if seq not in seen:
                seen.add(seq)
                text += frag
        parts = text.split("\n")
        lines = []
        for i, line in enumerate(parts):
            if line == "":
                continue
            finished = i < len(parts) - 1
            rec = None
            if finished:
                try:
                    v = json.loads(line)
                    rec = v if isinstance(v, dict) else None
                except ValueError:
                    rec = None
            lines.append(rec)
        out[run_id] = (lines, any(f[2] for f in fs))
    return out


def _kept_with_models(root):
    kept = _rows(root, """
        SELECT run_id, target, inputs FROM (
          SELECT *, row_number() OVER (PARTITION BY run_id
                   ORDER BY received_at, inputs, async_run, callback_url NULLS FIRST, target) AS rn
          FROM read_parquet('{root}/run_requests.parquet')) WHERE rn = 1""")
    models = {r["model_id"]: r for r in _rows(root, "SELECT model_id, family, input_schema FROM read_parquet('{root}/models.parquet')")}
    via_alias = {}
    for r in _rows(root, "SELECT alias, model_id FROM read_parquet('{root}/aliases.parquet') ORDER BY model_id"):
        if r["model_id"] in models:
            via_alias.setdefault(r["alias"], r["model_id"])
    for r in kept:
        mid = r["target"] if r["target"] in models else via_alias.get(r["target"])
        yield r, models.get(mid)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_score_adder_requests_by_hand(spark, data_dir, folder):
    import json

    root = os.path.join(data_dir, folder)
    want = {}
    for r, m in _kept_with_models(root):
        if m is None or m["family"] != "adder":
            continue
        try:
            elems = json.loads(r["inputs"])
        except ValueError:
            elems = None
        vals = [e.get("value") if isinstance(e, dict) else None for e in elems] if isinstance(elems, list) else []
        ints = len(vals) == 2 and all(type(v) is int and -2**63 <= v < 2**63 for v in vals)
        if not ints:
            want[r["run_id"]] = ("input_error", 400, None, None)
        elif vals[0] < 0 or vals[1] < 0:
            want[r["run_id"]] = (STEP_ERROR, 200, None, "ValueError('I can only sum positive integers')")
        elif vals[0] + vals[1] >= 2**63:
            want[r["run_id"]] = (STEP_ERROR, 200, None, "overflow")
        else:
            want[r["run_id"]] = ("success", 200, vals[0] + vals[1], None)
    got = {}
    for r in requests.score_adder_requests(spark, root).collect():
        msg = r.message
        if msg is not None and "Overflow" in msg:
            msg = "overflow"
        got[r.run_id] = (r.outcome, r.status, r.total, msg)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_write_results_read_back(spark, data_dir, folder):
    import json
    import math
    from collections import Counter

    from rowscore.plans.examples import write_results

    root = os.path.join(data_dir, folder)

    def out(tag, v):
        return {"type": "none", "value": None} if v is None else {"type": tag, "value": v}

    def canon(line):
        rec = json.loads(line)
        for o in rec["outputs"] or []:
            if isinstance(o.get("value"), list):
                o["value"] = [None if x is None else round(float(x), 5) if math.isfinite(float(x)) else str(x) for x in o["value"]]
        return json.dumps(rec, sort_keys=True)

    want = Counter()
    for r in _rows(root, "SELECT vec_id, label, embedding FROM read_parquet('{root}/embeddings.parquet')"):
        emb = None if r["embedding"] is None else [None if x is None else float(x) for x in r["embedding"]]
        want[(r["vec_id"], canon(json.dumps({"outputs": [out("integer", r["label"]), out("array", emb)], "error": None})))] += 1
    got = Counter((r.vec_id, canon(r.line)) for r in write_results(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_runs_per_target_bounds(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    exact = {(r["target"], r["day"]): (r["n"], r["d"]) for r in _rows(root, """
        SELECT target, CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS n, count(DISTINCT run_id) AS d
        FROM read_parquet('{root}/run_requests.parquet') GROUP BY 1, 2""")}
    got = {(r.target, r.day): (r.n_rows, r.approx_runs) for r in requests.approx_runs_per_target(spark, root).collect()}
    assert set(got) == set(exact)
    close = 0
    for k, (n, approx) in got.items():
        assert n == exact[k][0] and approx <= n
        close += abs(approx - exact[k][1]) <= 0.05 * exact[k][1]
    assert close >= 0.95 * len(got)


def _tag(v, present=True):
    if not present or v is None:
        return "none"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "fp"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "dictionary"
    return "array"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_input_types_by_hand(spark, data_dir, folder):
    import json
    from collections import Counter

    root = os.path.join(data_dir, folder)
    want = Counter()
    for r in _rows(root, "SELECT inputs FROM read_parquet('{root}/run_requests.parquet')"):
        try:
            elems = json.loads(r["inputs"])
        except (ValueError, TypeError):
            continue
        if not isinstance(elems, list):
            continue
        for pos, e in enumerate(elems):
            e = e if isinstance(e, dict) else {}
            v = e.get("value")
            want[(pos, "", _tag(v, "value" in e))] += 1
            if isinstance(v, dict):
                for k, fv in v.items():
                    want[(pos, k, _tag(fv))] += 1
    got = Counter({(r.pos, r.field, r.tag): r.n for r in requests.profile_input_types(spark, root).collect()})
    assert got == want


def _rank_ok(values, q, got):
    import math

    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentile_reports_within_rank_bounds(spark, data_dir, folder):
    from rowscore.plans import runs

    root = os.path.join(data_dir, folder)
    waits = {}
    for r in _rows(root, """
        WITH e AS (SELECT DISTINCT run_id, new_state, time, seq FROM read_parquet('{root}/run_transitions.parquet')),
        c AS (SELECT run_id, min(time) AS t FROM e WHERE new_state = 'created' GROUP BY run_id),
        s AS (SELECT run_id, min(time) AS t FROM e WHERE new_state = 'running' GROUP BY run_id)
        SELECT CAST(timezone('UTC', c.t) AS DATE) AS day, (epoch_us(s.t) - epoch_us(c.t)) / 1e6 AS w
        FROM c JOIN s USING (run_id)"""):
        if r["w"] >= 0:
            waits.setdefault(r["day"], []).append(r["w"])
    got = {r.day: r for r in runs.queue_wait_percentiles(spark, root).collect()}
    assert set(got) == set(waits)
    for day, ws in waits.items():
        g = got[day]
        assert g.n_runs == len(ws)
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            assert _rank_ok(ws, q, v), (day, q, v)
    sizes = {}
    routed = _rows(root, """
        WITH al AS (SELECT a.alias, min(a.model_id) AS model_id FROM read_parquet('{root}/aliases.parquet') a
                    JOIN read_parquet('{root}/models.parquet') m ON a.model_id = m.model_id GROUP BY a.alias)
        SELECT m2.family, length(r.inputs) AS size FROM read_parquet('{root}/run_requests.parquet') r
        LEFT JOIN read_parquet('{root}/models.parquet') m ON r.target = m.model_id LEFT JOIN al ON r.target = al.alias
        LEFT JOIN read_parquet('{root}/models.parquet') m2 ON m2.model_id = coalesce(m.model_id, al.model_id)""")
    for r in routed:
        sizes.setdefault(r["family"], []).append(r["size"])
    got = {r.family: r for r in requests.input_size_percentiles(spark, root).collect()}
    assert set(got) == set(sizes)
    for fam, ss in sizes.items():
        g = got[fam]
        assert (g.n_rows, g.max_size) == (len(ss), max(ss))
        assert _rank_ok(ss, 0.5, g.p50) and _rank_ok(ss, 0.95, g.p95), fam


def _first_misfit(decl, elems):
    """(field, kind) of the first value that does not fit its declared type, or None."""
    for d, e in zip(decl, elems):
        e = e if isinstance(e, dict) else {}
        v = e.get("value")
        if d["type"] == "file":
            if e.get("type") != "file" and brute_force.kind(v) != "null":
                return d["name"], brute_force.kind(v)
        elif brute_force.kind(v) != "null" and brute_force.kind(v) not in brute_force.ALLOWED.get(d["type"], set()):
            return d["name"], brute_force.kind(v)
        if d["type"] == "dictionary" and isinstance(v, dict):
            for f in d.get("fields") or []:
                if f["name"] in v:
                    k = brute_force.kind(v[f["name"]])
                    if k != "null" and k not in brute_force.ALLOWED.get(f["type"], set()):
                        return f"{d['name']}.{f['name']}", k
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conform_types_by_hand(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = {}
    for r, m in _kept_with_models(root):
        if m is None:
            continue
        try:
            elems = brute_force.loads(r["inputs"])
        except ValueError:
            continue
        decl = brute_force.loads(m["input_schema"])
        if not isinstance(elems, list) or len(elems) != len(decl):
            continue
        bad = _first_misfit(decl, elems)
        kind = None if bad is None else {"bigint": "integer", "object": "object"}.get(bad[1], bad[1])
        want[r["run_id"]] = (bad is None, None if bad is None else bad[0], kind)
    got = {r.run_id: (r.ok, r.bad_field, r.bad_kind) for r in requests.conform_types(spark, root).collect()}
    diff = {k: (got.get(k), want.get(k)) for k in set(got) | set(want) if got.get(k) != want.get(k)}
    assert not diff, f"{len(diff)} runs differ, e.g. {list(diff.items())[:5]}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validate_constraints_by_hand(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = {}
    for r, m in _kept_with_models(root):
        if m is None:
            continue
        try:
            elems = brute_force.loads(r["inputs"])
        except ValueError:
            continue
        decl = brute_force.loads(m["input_schema"])
        if not isinstance(elems, list) or len(elems) != len(decl) or _first_misfit(decl, elems) is not None:
            continue
        for d, e in zip(decl, elems):
            e = e if isinstance(e, dict) else {}
            v = e.get("value")
            if v is not None:
                fails = brute_force.failures(d, v, d["type"])
                if fails:
                    want[(r["run_id"], d["name"])] = (fails[0], tuple(fails))
            if d["type"] == "dictionary":
                obj = v if isinstance(v, dict) else {}
                for f in d.get("fields") or []:
                    fv = obj[f["name"]] if f["name"] in obj else (None if f.get("required") else f.get("default"))
                    if fv is None:
                        continue
                    fails = brute_force.failures(f, fv, f["type"])
                    if fails:
                        want[(r["run_id"], f"{d['name']}.{f['name']}")] = (fails[0], tuple(fails))
    got = {(r.run_id, r.field): (r.first, tuple(r.failures)) for r in requests.validate_constraints(spark, root).collect()}
    diff = {k: (got.get(k), want.get(k)) for k in set(got) | set(want) if got.get(k) != want.get(k)}
    assert not diff, f"{len(diff)} rows differ, e.g. {list(diff.items())[:5]}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_defaults_by_hand(spark, data_dir, folder):
    import json

    root = os.path.join(data_dir, folder)
    want = {}
    for r, m in _kept_with_models(root):
        if m is None:
            continue
        try:
            elems = brute_force.loads(r["inputs"])
        except ValueError:
            continue
        decl = brute_force.loads(m["input_schema"])
        if not isinstance(elems, list) or len(elems) != len(decl) or _first_misfit(decl, elems) is not None:
            continue
        for d, e in zip(decl, elems):
            e = e if isinstance(e, dict) else {}
            v = e.get("value")
            if v is None and e.get("type") != "file":
                want[(r["run_id"], d["name"])] = ("missing" if d.get("required") else "null", None)
            if d["type"] == "dictionary":
                obj = v if isinstance(v, dict) else {}
                for f in d.get("fields") or []:
                    name = f"{d['name']}.{f['name']}"
                    if f["name"] in obj and obj[f["name"]] is not None:
                        want[(r["run_id"], name)] = ("given", brute_force.py(obj[f["name"]]))
                    elif f.get("required"):
                        want[(r["run_id"], name)] = ("missing", None)
                    elif f["name"] in obj:
                        want[(r["run_id"], name)] = ("null", None)
                    else:
                        want[(r["run_id"], name)] = ("default", brute_force.py(f.get("default")))
    got = {}
    for row in requests.apply_defaults(spark, root).collect():
        value = None if row.value is None else json.loads(row.value)
        got[(row.run_id, row.field)] = (row.state, value)

    def same(a, b):
        if a is None or b is None:
            return a == b
        if a[0] != b[0]:
            return False
        x, y = a[1], b[1]
        if isinstance(x, float) or isinstance(y, float):
            return x == y or (x != x and y != y)
        return x == y

    diff = {k: (got.get(k), want.get(k)) for k in set(got) | set(want) if not same(got.get(k), want.get(k))}
    assert not diff, f"{len(diff)} rows differ, e.g. {list(diff.items())[:5]}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_read_requests_by_hand(spark, data_dir, folder):
    import json

    root = os.path.join(data_dir, folder)
    want = {}
    for r, m in _kept_with_models(root):
        if m is None:
            continue
        try:
            elems = json.loads(r["inputs"])
        except ValueError:
            continue
        if not isinstance(elems, list) or not all(isinstance(e, dict) for e in elems):
            continue
        decl = json.loads(m["input_schema"])
        if len(elems) != len(decl):
            want[(r["run_id"], None)] = (False, None, None, None, None, None, None, None, None)
            continue
        for pos, (d, e) in enumerate(zip(decl, elems)):
            v = e.get("value")
            remote = v.get("remote_id") if isinstance(v, dict) else None
            located = any(isinstance(x, str) and len(x) > 0 for x in (e.get("file_url"), e.get("file_path"), remote))
            want[(r["run_id"], pos)] = (True, d["name"], d["type"], e.get("type"), None if v is None else v,
                                        e.get("file_url"), e.get("file_path"), e.get("file_name"),
                                        e.get("type") == "file" and not located)
    got = {}
    for row in requests.read_requests(spark, root).collect():
        value = None if row.value is None else json.loads(row.value)
        got[(row.run_id, row.pos)] = (row.arity_ok, row.name, row.declared, row.tag, value, row.file_url,
                                      row.file_path, row.file_name, row.file_error)
    diff = {k: (got.get(k), want.get(k)) for k in set(got) | set(want) if got.get(k) != want.get(k)}
    assert not diff, f"{len(diff)} rows differ, e.g. {list(diff.items())[:3]}"


def _host(url):
    import re

    m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", url.replace(" ", "%20"))
    if not m:
        return None
    host = m.group(1).rsplit("@", 1)[-1]
    return re.sub(r":[0-9]*$", "", host) or None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_request_error_reasons_by_hand(spark, data_dir, folder):
    from collections import Counter

    root = os.path.join(data_dir, folder)
    want = Counter()
    for r, m in _kept_with_models(root):
        reason = brute_force.request_reason(None if m is None else m["input_schema"], r["inputs"])
        if reason is not None:
            want[(None if m is None else m["family"], reason)] += 1
    got = Counter({(r.family, r.reason): r.n_runs for r in requests.request_error_reasons(spark, root).collect()})
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalize_urls_by_hand(spark, data_dir, folder):
    import json
    import re
    from urllib.parse import quote

    root = os.path.join(data_dir, folder)
    urls = set()

    def walk(v):
        if isinstance(v, dict):
            for k, x in v.items():
                if k == "file_url" and isinstance(x, str):
                    urls.add(x)
                walk(x)
        elif isinstance(v, list):
            for x in v:
                walk(x)

    for r in _rows(root, "SELECT inputs FROM read_parquet('{root}/run_requests.parquet')"):
        try:
            walk(json.loads(r["inputs"]))
        except ValueError:
            continue
    want = {u: (u if re.search(r"%[0-9A-Fa-f]{2}", u) else quote(u, safe="/:")) for u in urls}
    got = {r.url: r.normalized for r in requests.normalize_urls(spark, root).collect()}
    assert got == want
