"""Declared model inputs: positional inputs, record fields and their rules.

``models.input_schema`` is a JSON list of declared inputs.  Each has ``name``,
``type`` (integer, fp, string, boolean, array, dictionary, file), ``required``,
an optional ``default`` and optional constraints; a ``dictionary`` input may
declare its own ``fields`` with the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RULE = (
    "name:string,type:string,required:boolean,default:variant,choices:array<variant>,"
    "gt:double,ge:double,lt:double,le:double,multiple_of:double,allow_inf_nan:boolean,"
    "max_digits:int,decimal_places:int,min_length:int,max_length:int"
)
# Parsed form of models.input_schema.
INPUT_SCHEMA = f"array<struct<{_RULE},fields:array<struct<{_RULE}>>>>"


def declared_inputs(models: DataFrame) -> DataFrame:
    """``model_id``, ``family``, ``decl`` (the parsed declaration list) and ``n_declared``."""
    decl = F.from_json(F.col("input_schema"), INPUT_SCHEMA)
    return models.select(
        "model_id",
        "family",
        decl.alias("decl"),
    ).withColumn("n_declared", F.size("decl"))
