"""Bind request inputs to declared inputs and check them.

The checks run per row with Spark's higher-order array functions over the
declared-input list that the (broadcast) model catalogue attaches to each
request, so validation adds no shuffle and no Python.  Each declared input,
and each declared field of a ``dictionary`` input, becomes a *slot*:

* ``conform_ok``: the value's JSON kind fits the declared type.  The only
  conversions allowed are integer to ``fp`` and object to record; booleans are
  never numbers, strings never convert, a JSON null passes.
* ``state``: ``given``, ``null``, ``missing`` or ``default`` after defaults
  are applied to absent optional fields.  An element that is not an object is
  ``missing``, required or not.
* ``failures``: the declared constraints the value breaks, in the order
  choices, gt, ge, lt, le, multiple_of, allow_inf_nan, max_digits,
  decimal_places, min_length, max_length.  NaN fails every bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowscore.functions.json import as_array, as_object, json_kind, object_texts, plain_number_text
from rowscore.operators.routing import resolve_targets
from rowscore.operators.schema import declared_inputs
from rowscore.session import broadcast_if, catalogue_fits
from rowscore.sources.requests import decode_inputs, dedupe_requests

# The order in which the declared constraints are evaluated.
CONSTRAINT_ORDER = (
    "choices", "gt", "ge", "lt", "le", "multiple_of", "allow_inf_nan",
    "max_digits", "decimal_places", "min_length", "max_length",
)
# The order in which request checks are reported; the first failing one is the reason.
REASON_ORDER = ("unknown_target", "bad_json", "arity", "type", "file", "missing", "constraint")

_RULE_KEYS = (
    "default", "choices", "gt", "ge", "lt", "le", "multiple_of", "allow_inf_nan",
    "max_digits", "decimal_places", "min_length", "max_length",
)
_NUMERIC = ("integer", "bigint", "number")


def _nonempty(c: Column) -> Column:
    return F.coalesce(F.length(c) > 0, F.lit(False))


def _slot(field: Column, top: bool, rule: Column, tag: Column, value: Column, text: Column,
          present: Column, has_location: Column, is_object: Column) -> Column:
    cols = [
        field.cast("string").alias("field"),
        F.lit(top).alias("top"),
        rule["type"].alias("declared"),
        F.coalesce(rule["required"], F.lit(False)).alias("required"),
        tag.cast("string").alias("tag"),
        value.alias("value"),
        text.cast("string").alias("text"),
        present.alias("present"),
        has_location.alias("has_location"),
        is_object.alias("is_object"),
    ]
    cols += [rule[k].alias(k) for k in _RULE_KEYS]
    return F.struct(*cols)


def _slots(decl: Column, elems: Column, texts: Column) -> Column:
    """Flat slot list: each declared input followed by its declared record fields."""

    def per_input(d: Column, i: Column) -> Column:
        e = F.get(elems, i)
        value = e["value"]
        text = F.get(texts, i)["value"]
        remote = F.try_variant_get(value, "$.remote_id", "variant")
        remote_ok = (F.schema_of_variant(remote) == "STRING") & _nonempty(F.try_variant_get(remote, "$", "string"))
        has_location = _nonempty(e["file_url"]) | _nonempty(e["file_path"]) | F.coalesce(remote_ok, F.lit(False))
        top = _slot(d["name"], True, d, e["type"], value, text, value.isNotNull(), has_location, e.isNotNull())
        vmap = as_object(value)
        tmap = object_texts(text)

        def per_field(f: Column) -> Column:
            present = F.coalesce(F.map_contains_key(vmap, f["name"]), F.lit(False))
            return _slot(
                F.concat(d["name"], F.lit("."), f["name"]), False, f, F.lit(None).cast("string"),
                F.try_element_at(vmap, f["name"]), F.try_element_at(tmap, f["name"]), present, F.lit(True), F.lit(True),
            )

        fields = F.when(d["type"] == "dictionary", F.transform(F.coalesce(d["fields"], F.array()), per_field))
        no_fields = F.filter(F.array(top), lambda _: F.lit(False))
        return F.concat(F.array(top), F.coalesce(fields, no_fields))

    return F.flatten(F.transform(decl, per_input))


def _conforms(s: Column) -> Column:
    kind, declared = s["kind"], s["declared"]
    passes_null = kind.isin("null", "absent")
    by_type = (
        F.when(declared == "integer", kind == "integer")
        .when(declared == "fp", kind.isin(*_NUMERIC))
        .when(declared == "string", kind == "string")
        .when(declared == "boolean", kind == "boolean")
        .when(declared == "array", kind == "array")
        .when(declared == "dictionary", kind == "object")
        .when(declared == "file", F.when(s["top"], F.coalesce(s["tag"] == "file", F.lit(False))).otherwise(F.lit(True)))
        .otherwise(F.lit(True))
    )
    return F.when(~s["present"], F.lit(True)).otherwise(passes_null | by_type)


def _state(s: Column) -> Column:
    kind, required = s["kind"], s["required"]
    is_null = kind.isin("null", "absent")
    # A file input names its file outside its value; whether it does is checked apart.
    is_file = F.coalesce((s["tag"] == "file") & (s["declared"] == "file"), F.lit(False))
    top_state = F.when(~s["is_object"], F.lit("missing")).when(
        is_null & ~is_file,
        F.when(required, F.lit("missing")).otherwise(F.lit("null")),
    )
    field_state = (
        F.when(~s["present"], F.when(required, F.lit("missing")).otherwise(F.lit("default")))
        .when(is_null, F.when(required, F.lit("missing")).otherwise(F.lit("null")))
        .otherwise(F.lit("given"))
    )
    return F.when(s["top"], F.coalesce(top_state, F.lit("given"))).otherwise(field_state)


def _failures(s: Column) -> Column:
    kind = s["eff_kind"]
    eff = s["eff"]
    isnum = kind.isin(*_NUMERIC)
    d = F.try_variant_get(eff, "$", "double")
    nan = F.isnan(d)
    # Whole numbers are compared exactly where 38 digits suffice; a double holds about 16.
    whole = F.when(kind.isin("integer", "bigint"), F.try_variant_get(eff, "$", "decimal(38,0)"))
    as_fp = (s["declared"] == "fp") | (kind == "number")
    digits = F.when(as_fp, plain_number_text(d)).otherwise(F.to_json(eff))
    places = F.when(F.instr(digits, ".") > 0, F.length(F.substring_index(digits, ".", -1))).otherwise(F.lit(0))
    length = (
        F.when(kind == "string", F.length(F.try_variant_get(eff, "$", "string")))
        .when(kind == "array", F.size(as_array(eff)))
        .when(kind == "object", F.size(as_object(eff)))
    )
    has_len = length.isNotNull()
    eff_json = F.to_json(eff)

    def bound(name: str, ok: Column, exact: Column) -> Column:
        return F.when(isnum & s[name].isNotNull() & (nan | ~F.coalesce(exact, ok)), F.lit(name))

    def below(name: str) -> Column:
        return F.floor(s[name]).try_cast("decimal(38,0)")

    def above(name: str) -> Column:
        return F.ceil(s[name]).try_cast("decimal(38,0)")

    factor = s["multiple_of"]
    rest = F.coalesce(F.when(factor == F.floor(factor), F.try_mod(whole, below("multiple_of"))).cast("double"), F.try_mod(d, factor))

    checks = [
        F.when(s["choices"].isNotNull() & ~F.array_contains(F.transform(s["choices"], lambda c: F.to_json(c)), eff_json), F.lit("choices")),
        bound("gt", d > s["gt"], whole > below("gt")),
        bound("ge", d >= s["ge"], whole >= above("ge")),
        bound("lt", d < s["lt"], whole < above("lt")),
        bound("le", d <= s["le"], whole <= below("le")),
        F.when(isnum & factor.isNotNull() & F.coalesce(rest != 0, F.lit(True)), F.lit("multiple_of")),
        F.when(isnum & (s["allow_inf_nan"] == F.lit(False)) & (nan | (F.abs(d) == F.lit(float("inf")))), F.lit("allow_inf_nan")),
        F.when(isnum & s["max_digits"].isNotNull() & (F.length(digits) > s["max_digits"]), F.lit("max_digits")),
        F.when(isnum & s["decimal_places"].isNotNull() & (places > s["decimal_places"]), F.lit("decimal_places")),
        F.when(has_len & s["min_length"].isNotNull() & (length < s["min_length"]), F.lit("min_length")),
        F.when(has_len & s["max_length"].isNotNull() & (length > s["max_length"]), F.lit("max_length")),
    ]
    return F.when(kind.isin("null", "absent") | kind.isNull(), F.array().cast("array<string>")).otherwise(
        F.array_compact(F.array(*checks))
    )


def check_slots(slots: Column) -> Column:
    """Add kind, conformance, default state, effective value and constraint failures to every slot."""
    s1 = F.transform(slots, lambda s: s.withField("kind", json_kind(s["value"], s["text"])))
    s2 = F.transform(s1, lambda s: s.withField("conform_ok", _conforms(s)).withField("state", _state(s)))
    s3 = F.transform(
        s2,
        lambda s: s.withField(
            "eff",
            F.when(s["state"] == "given", s["value"]).when(s["state"] == "default", s["default"]),
        ).withField(
            "eff_text", F.when(s["state"] == "given", s["text"])
        ),
    )
    s4 = F.transform(s3, lambda s: s.withField("eff_kind", json_kind(s["eff"], s["eff_text"])))
    return F.transform(s4, lambda s: s.withField("failures", _failures(s)))


_SLOT_EXPRESSIONS: dict = {}


def _checked_slots() -> Column:
    """The slot-check expression over columns decl, elems and texts, built once per Spark context.

    It is a large expression; building it costs thousands of calls into the
    JVM, and it depends on nothing but column names.
    """
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    key = id(sc)
    if key not in _SLOT_EXPRESSIONS:
        _SLOT_EXPRESSIONS.clear()
        _SLOT_EXPRESSIONS[key] = check_slots(_slots(F.col("decl"), F.col("elems"), F.col("texts")))
    return _SLOT_EXPRESSIONS[key]


def bind_requests(requests: DataFrame, models: DataFrame, aliases: DataFrame, dedupe: bool = True) -> DataFrame:
    """Resolve, decode and check every request.

    One row per run (the kept copy of retries when ``dedupe``) with
    ``model_id``, ``family``, ``n_inputs``, ``arity_ok``, the checked
    ``slots``, the first non-conforming slot, and ``reason``: the first
    failing check in the order unknown_target, bad_json, arity, type, file,
    missing, constraint (null when the request is valid).
    """
    base = dedupe_requests(requests) if dedupe else requests
    small = catalogue_fits(models, aliases)
    routed = resolve_targets(base, models, aliases, small=small)
    decl = broadcast_if(declared_inputs(models), small)
    df = decode_inputs(routed).join(decl, "model_id", "left")
    df = df.withColumn("arity_ok", F.coalesce(F.col("is_list") & (F.col("n_inputs") == F.col("n_declared")), F.lit(False)))
    slots = F.when(F.col("arity_ok") & F.col("elems").isNotNull(), _checked_slots())
    df = df.withColumn("slots", slots)
    bad = F.filter(F.col("slots"), lambda s: ~F.coalesce(s["conform_ok"], F.lit(False)))
    df = (
        df.withColumn("bad_slot", F.get(bad, 0))
        .withColumn("conform_ok", F.coalesce(F.col("arity_ok") & (F.size(bad) == 0), F.lit(False)))
        .withColumn("file_error", F.exists("slots", lambda s: s["top"] & F.coalesce(s["tag"] == "file", F.lit(False)) & ~s["has_location"]))
        .withColumn("has_missing", F.exists("slots", lambda s: s["state"] == "missing"))
        .withColumn("has_failure", F.exists("slots", lambda s: F.size(s["failures"]) > 0))
    )
    reason = (
        F.when(F.col("model_id").isNull(), F.lit("unknown_target"))
        .when(~F.col("is_list"), F.lit("bad_json"))
        .when(~F.col("arity_ok"), F.lit("arity"))
        .when(~F.col("conform_ok"), F.lit("type"))
        .when(F.col("file_error"), F.lit("file"))
        .when(F.col("has_missing"), F.lit("missing"))
        .when(F.col("has_failure"), F.lit("constraint"))
    )
    return df.withColumn("reason", reason)
