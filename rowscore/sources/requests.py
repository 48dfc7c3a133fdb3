"""Run requests: retries collapsed, inputs decoded, typed columns encoded back.

A request is one row: ``run_id``, ``received_at``, ``target``, ``inputs`` (a
JSON list of tagged values), ``async_run`` and ``callback_url``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowscore.functions.json import (
    INPUT_ELEMENTS,
    INPUT_VALUE_TEXTS,
    RAW_LIST,
    list_elements,
    looks_like_list,
)

REQUEST_COLUMNS = ("run_id", "received_at", "target", "inputs", "async_run", "callback_url")


def request_copy() -> Column:
    """A received request as a struct; the smallest one of a run is the copy that counts."""
    return F.struct("received_at", "inputs", "async_run", "callback_url", "target")


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One request per run: the first received copy of client retries.

    Ties on ``received_at`` go to the smaller ``inputs``, then ``async_run``
    false first, then ``callback_url`` (null first), then ``target``.  The
    choice is a ``min`` over a struct, so Spark combines copies map-side
    before the shuffle on ``run_id``; no copy group is ever sorted or
    collected.  ``n_copies`` counts the rows of the run.
    """
    return (
        requests.groupBy("run_id")
        .agg(F.min(request_copy()).alias("k"), F.count(F.lit(1)).cast("int").alias("n_copies"))
        .select(
            "run_id",
            F.col("k.received_at").alias("received_at"),
            F.col("k.target").alias("target"),
            F.col("k.inputs").alias("inputs"),
            F.col("k.async_run").alias("async_run"),
            F.col("k.callback_url").alias("callback_url"),
            "n_copies",
        )
    )


def _input_element(v: Column) -> Column:
    """One input read from its own JSON value; null if that is not an object."""
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), F.struct(
        F.try_variant_get(v, "$.type", "string").alias("type"), F.try_variant_get(v, "$.value", "variant").alias("value"),
        *[F.try_variant_get(v, f"$.{k}", "string").alias(k) for k in ("file_name", "file_path", "file_url")],
    ))


def decode_inputs(df: DataFrame, inputs: str = "inputs") -> DataFrame:
    """Parse the tagged input list of every row.

    Adds ``is_list`` (the text is a JSON list), ``n_inputs`` (its length),
    ``elems`` (type, variant value, file keys per element, null for an
    element that is not an object) and ``texts`` (each
    value's JSON text, used to tell integers from decimals).
    """
    text = F.col(inputs)
    elems = list_elements(text, INPUT_ELEMENTS, _input_element)
    raw = F.from_json(text, RAW_LIST)
    listy = looks_like_list(text)
    return (
        df.withColumn("elems", elems)
        .withColumn("texts", F.when(F.col("elems").isNotNull(), F.coalesce(
            F.from_json(text, INPUT_VALUE_TEXTS), F.transform(raw, lambda r: F.from_json(r, "struct<value:string>")))))
        .withColumn(
            "n_inputs",
            F.when(F.col("elems").isNotNull(), F.size("elems")).otherwise(F.when(listy, F.size(raw))).cast("int"),
        )
        .withColumn("n_inputs", F.when(F.col("n_inputs") >= 0, F.col("n_inputs")))
        .withColumn("is_list", F.col("n_inputs").isNotNull())
    )


def _element(tag: str, value: Column) -> Column:
    """One tagged input as JSON text; a null value becomes the ``none`` tag."""
    return F.when(value.isNull(), F.lit('{"type":"none","value":null}')).otherwise(
        F.to_json(F.struct(F.lit(tag).alias("type"), value.alias("value")))
    )


def encode_requests(df: DataFrame, columns: list[tuple[str, str]], keep: list[str] | None = None) -> DataFrame:
    """Encode typed columns as a tagged input list, the inverse of decoding.

    ``columns`` pairs each column with its wire tag: ``integer``, ``fp``,
    ``string``, ``boolean``, ``array`` or ``dictionary``.  A ``dictionary``
    column holding JSON text is embedded as the parsed object when it parses
    as an object, else sent as a ``string`` holding the text unchanged.  A
    null column becomes ``{"type": "none", "value": null}``.
    """
    parts = []
    for name, tag in columns:
        c = F.col(name)
        if tag == "dictionary":
            obj = F.try_parse_json(c)
            is_obj = F.coalesce(F.schema_of_variant(obj).startswith("OBJECT"), F.lit(False))
            parts.append(F.when(is_obj, _element("dictionary", obj)).otherwise(_element("string", c)))
        elif tag == "fp":
            parts.append(_element(tag, c.cast("double")))
        else:
            parts.append(_element(tag, c))
    return df.select(*(keep or []), F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]")).alias("inputs"))
