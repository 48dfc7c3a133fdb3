"""Request-level jobs built on the bound and checked request rows."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from rowscore.functions.json import as_array, as_object, public_kind


def _value_json(v: Column, depth: int = 4) -> Column:
    """JSON text of a variant; null when absent or JSON null.

    Spark writes a NaN or Infinity as text.  Here it stays a bare word, down
    to ``depth`` levels of lists and objects.
    """
    d, kind, plain = F.try_variant_get(v, "$", "double"), F.schema_of_variant(v), F.to_json(v)
    is_float = kind.isin("DOUBLE", "FLOAT")
    special = (F.when(is_float & F.isnan(d), F.lit("NaN"))
               .when(is_float & (d == float("inf")), F.lit("Infinity"))
               .when(is_float & (d == float("-inf")), F.lit("-Infinity")))
    if depth:
        def inner(x: Column) -> Column:
            return F.coalesce(_value_json(x, depth - 1), F.lit("null"))

        odd = plain.rlike('"(NaN|-?Infinity)"')
        members = F.transform(F.map_entries(as_object(v)), lambda e: F.concat(F.to_json(F.array(e["key"])), inner(e["value"])))
        members = F.transform(members, lambda m: F.regexp_replace(m, r'^\["((?:[^"\\]|\\.)*)"\]', '"$1":'))
        special = (F.when(odd & kind.startswith("ARRAY"), F.concat(F.lit("["), F.array_join(F.transform(as_array(v), inner), ","), F.lit("]")))
                   .when(odd & kind.startswith("OBJECT"), F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")))
                   .otherwise(special))
    return F.when(v.isNotNull() & (kind != "VOID"), F.coalesce(special, plain))


def _element_value(text: str | None, pos) -> str | None:
    import json

    if text is None or pos is None or pos != pos:
        return None
    try:
        elems = json.loads(text)
        v = elems[int(pos)].get("value")
    except (ValueError, IndexError, AttributeError, TypeError):
        return None
    return None if v is None else json.dumps(v, ensure_ascii=False)


@pandas_udf(T.StringType())
def _element_value_udf(texts: pd.Series, positions: pd.Series) -> pd.Series:
    return pd.Series([_element_value(t, p) for t, p in zip(texts, positions)], dtype=object)


def _value_text(v: Column, inputs: Column, pos: Column) -> Column:
    """JSON text of an input value.

    Spark writes a non-finite number inside a value as the string "NaN";
    requests whose text holds a bare NaN or Infinity are re-read by a small
    Python helper that keeps them numbers.  Every other value is written on
    the JVM.
    """
    odd = inputs.rlike(r"(^|[^A-Za-z\"])(NaN|-?Infinity)")
    fixed = _element_value_udf(F.when(odd, inputs), pos)
    return F.when(v.isNotNull() & (F.schema_of_variant(v) != "VOID"), F.when(odd, fixed).otherwise(F.to_json(v)))


def keep_if(df: DataFrame, cond: Column) -> DataFrame:
    """Keep rows where ``cond`` holds, without a Filter the optimizer could push below costly columns.

    A pushed-down filter would re-evaluate the decoding and checking
    expressions inside its condition; an explode of a one-element array
    reads the computed columns instead.
    """
    cols = df.columns
    kept = df.select(F.explode(F.when(F.coalesce(cond, F.lit(False)), F.array(F.struct(*cols)))).alias("_k"))
    return kept.select(*[F.col(f"_k.{c}").alias(c) for c in cols])


def score_outcomes(bound: DataFrame) -> DataFrame:
    """Outcome of every run: ``success`` or ``input_error`` with its reason and HTTP status."""
    outcome = F.when(F.col("reason").isNull(), F.lit("success")).otherwise(F.lit("input_error"))
    return bound.select(
        "run_id",
        "model_id",
        F.col("n_inputs").cast("int").alias("n_inputs"),
        outcome.alias("outcome"),
        F.when(outcome == "success", F.lit(200)).otherwise(F.lit(400)).alias("status"),
        "reason",
    )


def bound_inputs(bound: DataFrame) -> DataFrame:
    """Each resolved, parsable request's inputs bound by position to the declared inputs.

    Requests whose list length differs from the declaration give one row with
    ``arity_ok`` false and null input columns.
    """
    ok = keep_if(bound.select("run_id", "model_id", "is_list", "arity_ok", "inputs", "elems", "slots"),
                 F.col("model_id").isNotNull() & F.col("is_list"))
    top = F.filter("slots", lambda s: s["top"])
    rows = ok.select(
        "run_id",
        "arity_ok",
        "inputs",
        "elems",
        F.when(F.col("arity_ok"), top).alias("tops"),
    ).select("run_id", "arity_ok", "inputs", "elems", F.posexplode_outer("tops").alias("pos", "s"))
    e = F.get(F.col("elems"), F.col("pos"))
    return rows.select(
        "run_id",
        "arity_ok",
        F.col("pos").cast("int").alias("pos"),
        F.col("s.field").alias("name"),
        F.col("s.declared").alias("declared"),
        e["type"].alias("tag"),
        _value_text(e["value"], F.col("inputs"), F.col("pos")).alias("value"),
        e["file_url"].alias("file_url"),
        e["file_path"].alias("file_path"),
        e["file_name"].alias("file_name"),
        F.when(F.col("s").isNotNull(), F.coalesce(e["type"] == "file", F.lit(False)) & ~F.col("s.has_location")).alias("file_error"),
    )


def _checked(bound: DataFrame) -> DataFrame:
    cols = bound.select("run_id", "model_id", "arity_ok", "conform_ok", "bad_slot", "slots")
    return keep_if(cols, F.col("model_id").isNotNull() & F.col("arity_ok"))


def conform_report(bound: DataFrame) -> DataFrame:
    """Per run: whether every value fits its declared type, and the first one that does not."""
    return _checked(bound).select(
        "run_id",
        F.col("conform_ok").alias("ok"),
        F.col("bad_slot.field").alias("bad_field"),
        public_kind(F.col("bad_slot.kind")).alias("bad_kind"),
    )


def defaults_report(bound: DataFrame) -> DataFrame:
    """Per run and declared record field (and null top-level input): its state and resulting value."""
    checked = _checked(bound)
    rows = checked.select("run_id", F.explode(F.when(F.col("conform_ok"), F.col("slots"))).alias("s"))
    rows = rows.where(~F.col("s.top") | (F.col("s.state") != "given"))
    value = F.when(F.col("s.state").isin("given", "default"), _value_json(F.col("s.eff")))
    return rows.select("run_id", F.col("s.field").alias("field"), F.col("s.state").alias("state"), value.alias("value"))


def constraint_report(bound: DataFrame) -> DataFrame:
    """Per run and field with at least one broken constraint: the first and all failures."""
    checked = _checked(bound)
    rows = checked.select("run_id", F.explode(F.when(F.col("conform_ok"), F.col("slots"))).alias("s"))
    rows = rows.where(F.size("s.failures") > 0)
    return rows.select(
        "run_id",
        F.col("s.field").alias("field"),
        F.col("s.failures")[0].alias("first"),
        F.col("s.failures").alias("failures"),
    )


def slot_value(slots: str, field: str, as_type: str) -> Column:
    """The value (after defaults) of a named slot, cast to a Spark type."""
    s = F.get(F.filter(slots, lambda x: x["field"] == field), 0)
    return F.try_variant_get(s["eff"], "$", as_type)
