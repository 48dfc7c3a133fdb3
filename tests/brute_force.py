"""Plain-Python statements of the request checks and the alias merge, row by row.

Slow and simple on purpose: they are the yardstick the Spark jobs are tested against.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal


class Num(str):
    """A JSON number that remembers whether it was written as an integer."""

    is_int = False


def _int(s):
    n = Num(s)
    n.is_int = True
    return n


def _float(s):
    return Num(s)


def loads(text):
    return json.loads(text, parse_int=_int, parse_float=_float, parse_constant=_float)


def kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, Num):
        if v.is_int:
            return "integer" if -(2**63) <= int(v) < 2**63 else "bigint"
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    raise TypeError(v)


ALLOWED = {
    "integer": {"integer"}, "fp": {"integer", "bigint", "number"}, "string": {"string"},
    "boolean": {"boolean"}, "array": {"array"}, "dictionary": {"object"},
}


def plain(f: float) -> str:
    if f != f or f in (float("inf"), float("-inf")):
        return repr(f)
    t = format(Decimal(repr(f)), "f")
    return t if "." in t else t + ".0"


def py(v):
    """Plain Python value of a parsed JSON value (numbers as int or float)."""
    if isinstance(v, Num):
        return int(v) if v.is_int else float(v)
    if isinstance(v, list):
        return [py(x) for x in v]
    if isinstance(v, dict):
        return {k: py(x) for k, x in v.items()}
    return v


def failures(rule: dict, value, declared: str) -> list[str]:
    k = kind(value)
    if k == "null":
        return []
    out = []
    num = k in ("integer", "bigint", "number")
    d = float(value) if num else None
    if rule.get("choices") is not None:
        if py(value) not in [py(c) for c in rule["choices"]]:
            out.append("choices")
    for name, ok in (("gt", lambda b: d > b), ("ge", lambda b: d >= b), ("lt", lambda b: d < b), ("le", lambda b: d <= b)):
        if num and rule.get(name) is not None and (d != d or not ok(float(rule[name]))):
            out.append(name)
    m = rule.get("multiple_of")
    if num and m is not None and (d != d or m == 0 or d % float(m) != 0):
        out.append("multiple_of")
    if num and rule.get("allow_inf_nan") is False and (d != d or d in (float("inf"), float("-inf"))):
        out.append("allow_inf_nan")
    if num:
        text = plain(d) if (declared == "fp" or k == "number") else str(int(value))
        if rule.get("max_digits") is not None and len(text) > int(rule["max_digits"]):
            out.append("max_digits")
        places = len(text.split(".", 1)[1]) if "." in text else 0
        if rule.get("decimal_places") is not None and places > int(rule["decimal_places"]):
            out.append("decimal_places")
    if k in ("string", "array", "object"):
        n = len(value)
        if rule.get("min_length") is not None and n < int(rule["min_length"]):
            out.append("min_length")
        if rule.get("max_length") is not None and n > int(rule["max_length"]):
            out.append("max_length")
    return out


def _nonempty(v) -> bool:
    return isinstance(v, str) and not isinstance(v, Num) and len(v) > 0


def request_reason(model, inputs: str) -> str | None:
    """The first failing check of one request, or None when it is valid."""
    if model is None:
        return "unknown_target"
    try:
        elems = loads(inputs)
    except ValueError:
        return "bad_json"
    if not isinstance(elems, list):
        return "bad_json"
    decl = loads(model)
    if len(elems) != len(decl):
        return "arity"
    for d, e in zip(decl, elems):
        e = e if isinstance(e, dict) else {}
        v = e.get("value")
        if d["type"] == "file":
            if e.get("type") != "file" and kind(v) != "null":
                return "type"
        elif kind(v) != "null" and kind(v) not in ALLOWED.get(d["type"], {kind(v)}):
            return "type"
        if d["type"] == "dictionary" and isinstance(v, dict):
            for f in d.get("fields") or []:
                if f["name"] in v:
                    fv = v[f["name"]]
                    if kind(fv) != "null" and kind(fv) not in ALLOWED.get(f["type"], {kind(fv)}):
                        return "type"
    for e in elems:
        if isinstance(e, dict) and e.get("type") == "file":
            v = e.get("value")
            remote = v.get("remote_id") if isinstance(v, dict) else None
            if not (_nonempty(e.get("file_url")) or _nonempty(e.get("file_path")) or _nonempty(remote)):
                return "file"
    missing, broken = False, False
    for d, e in zip(decl, elems):
        v = e.get("value") if isinstance(e, dict) else None
        if v is None and e.get("type") != "file" and d.get("required"):
            missing = True
        broken |= bool(failures(d, v, d["type"]))
        if d["type"] == "dictionary":
            obj = v if isinstance(v, dict) else {}
            for f in d.get("fields") or []:
                if f["name"] in obj:
                    fv = obj[f["name"]]
                    if fv is None and f.get("required"):
                        missing = True
                elif f.get("required"):
                    missing = True
                    continue
                else:
                    fv = f.get("default")
                broken |= bool(failures(f, fv, f["type"]))
    if missing:
        return "missing"
    if broken:
        return "constraint"
    return None


ALIAS_RE = re.compile(r"^[a-zA-Z0-9][a-zA-Z0-9\-._/]*[a-zA-Z0-9]:[0-9A-Za-z][0-9A-Za-z\-_.]{0,127}[0-9A-Za-z]$")


def merge_aliases(aliases: list[dict], changes: list[dict], model_ids: set[str]):
    """The alias table after the change log, and the refused changes with reasons."""
    resolve = {m: m for m in model_ids}
    for a in aliases:
        if a["model_id"] in model_ids and a["alias"] not in resolve:
            resolve[a["alias"]] = a["model_id"]
    for a in aliases:
        if a["model_id"] in model_ids:
            resolve.setdefault(a["alias"], a["model_id"])
    table = {a["alias"]: [a["model_id"], bool(a["locked"]) if a["locked"] is not None else False] for a in aliases}
    seen, uniq = set(), []
    for c in changes:
        if c["change_id"] not in seen:
            seen.add(c["change_id"])
            uniq.append(c)
    uniq.sort(key=lambda c: (c["alias"], c["changed_at"], c["change_id"]))
    rejects = {}
    for c in uniq:
        op = (c["op"] or "").strip().lower()
        alias = c["alias"]
        target = resolve.get(c["target"]) if c["target"] is not None else None
        if op not in ("upsert", "delete"):
            rejects[c["change_id"]] = "bad_op"
            continue
        if not ALIAS_RE.match(alias):
            rejects[c["change_id"]] = "bad_name"
            continue
        if op == "upsert" and target is None:
            rejects[c["change_id"]] = "unknown_target"
            continue
        row = table.get(alias)
        if row is not None and row[1] and not (op == "upsert" and c["locked"] is False):
            rejects[c["change_id"]] = "locked"
            continue
        if op == "delete":
            if row is None:
                rejects[c["change_id"]] = "not_found"
            else:
                del table[alias]
            continue
        if row is None:
            table[alias] = [target, bool(c["locked"]) if c["locked"] is not None else False]
            continue
        if c["overwrite"]:
            row[0] = target
        elif target != row[0]:
            rejects[c["change_id"]] = "exists"
        if c["locked"] is not None:
            row[1] = bool(c["locked"])
    return table, rejects
