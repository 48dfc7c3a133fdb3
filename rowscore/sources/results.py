"""Delivered run results: latest copy per run, typed outputs, JSON result lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowscore.functions.json import list_elements
from rowscore.functions.time import epoch_seconds_to_ts

# One run output: its wire tag, value and, for files, the stored file.
OUTPUT_ELEMENTS = (
    "array<struct<type:string,value:variant,file:struct<name:string,path:string,url:string,size:bigint>>>"
)


def result_copy() -> Column:
    """A delivered result as a struct; the largest one of a run is the copy that counts."""
    return F.struct(
        F.col("updated_at"),
        F.col("created_at"),
        F.col("outputs"),
        F.col("error.type").alias("t"),
        F.col("error.message").alias("m"),
        F.col("error.traceback").alias("tb"),
        F.col("error").alias("error"),
    )


def latest_results(results: DataFrame) -> DataFrame:
    """One result per run: the copy with the largest ``updated_at``.

    Ties go to the larger ``created_at``, then ``outputs``, then the error's
    type, message and traceback (null lowest).  A ``max`` over a struct
    combines repeated deliveries map-side before the shuffle on ``run_id``.
    """
    return results.groupBy("run_id").agg(F.max(result_copy()).alias("b")).select(
        "run_id",
        F.col("b.created_at").alias("created_at"),
        F.col("b.updated_at").alias("updated_at"),
        F.col("b.outputs").alias("outputs"),
        F.col("b.error").alias("error"),
    )


def parse_outputs(outputs: Column) -> Column:
    """The output list as typed elements; null when the text is not a JSON list.

    An element that is not an object has neither tag, value nor file.
    """
    def element(v: Column) -> Column:
        stored = F.struct(*[F.try_variant_get(v, f"$.file.{k}", t).alias(k) for k, t in (("name", "string"), ("path", "string"), ("url", "string"), ("size", "bigint"))])
        has_file = F.schema_of_variant(F.try_variant_get(v, "$.file", "variant")).startswith("OBJECT")
        return F.struct(
            F.try_variant_get(v, "$.type", "string").alias("type"), F.try_variant_get(v, "$.value", "variant").alias("value"), F.when(has_file, stored).alias("file")
        )

    return list_elements(outputs, OUTPUT_ELEMENTS, element)


def ingest_results(results: DataFrame) -> DataFrame:
    """Typed result table: UTC timestamps, error type and unwrapped output tags and URLs.

    ``bad_outputs`` marks results whose outputs do not parse as a list or
    hold a file output without a URL; those are the quarantine set.
    """
    latest = latest_results(results).withColumn("outs", parse_outputs(F.col("outputs")))
    files = F.filter("outs", lambda o: F.coalesce(o["type"] == "file", F.lit(False)))
    return latest.select(
        "run_id",
        epoch_seconds_to_ts(F.col("created_at")).alias("created_at"),
        epoch_seconds_to_ts(F.col("updated_at")).alias("updated_at"),
        F.col("error.type").alias("error_type"),
        F.size("outs").cast("int").alias("n_outputs"),
        F.transform("outs", lambda o: o["type"]).alias("output_types"),
        F.transform(files, lambda o: o["file"]["url"]).alias("file_urls"),
        (
            (F.col("outputs").isNotNull() & F.col("outs").isNull())
            | F.coalesce(F.exists(files, lambda o: o["file"]["url"].isNull()), F.lit(False))
        ).alias("bad_outputs"),
    ).withColumn("n_outputs", F.when(F.col("n_outputs") >= 0, F.col("n_outputs")))


def write_result_lines(df: DataFrame, outputs: list[tuple[str, str]], key: str | None = None, error: str | None = None,
                       message: str | None = None) -> DataFrame:
    """Format typed columns as one JSON result line per row: ordered tagged outputs, null error.

    ``outputs`` pairs each column with its wire tag (``integer``, ``fp``,
    ``string``, ``boolean``, ``array``, ``dictionary``).  Array elements of
    float columns are widened to double.  A null column becomes the ``none`` tag.
    Rows whose ``error`` column holds an error's type get null outputs and
    that error, with the text of the ``message`` column.
    """
    parts = []
    for name, tag in outputs:
        c = F.col(name)
        if tag == "array":
            c = F.transform(c, lambda x: x.cast("double")) if _is_numeric_array(df, name) else c
        elif tag == "fp":
            c = c.cast("double")
        parts.append(
            F.when(c.isNull(), F.lit('{"type":"none","value":null}')).otherwise(
                F.to_json(F.struct(F.lit(tag).alias("type"), c.alias("value")))
            )
        )
    line = F.concat(F.lit('{"outputs":['), F.concat_ws(",", *parts), F.lit('],"error":null}'))
    if error:
        text = F.col(message) if message else F.lit(None).cast("string")
        failed = F.struct(F.col(error).alias("type"), text.alias("message"), F.lit(None).cast("string").alias("traceback"))
        failed = F.concat(F.lit('{"outputs":null,"error":'), F.to_json(failed, {"ignoreNullFields": "false"}), F.lit("}"))
        line = F.when(F.col(error).isNotNull(), failed).otherwise(line)
    return df.select(*([key] if key else []), line.alias("line"))


def _is_numeric_array(df: DataFrame, name: str) -> bool:
    dt = df.schema[name].dataType
    return getattr(dt, "elementType", None) is not None and dt.elementType.typeName() in ("float", "double", "integer", "long", "short", "byte")


FILE_OUTPUT = "struct<name:string,path:string,url:string,size:bigint>"


def manifest_result_lines(manifest: DataFrame, key: str = "run_id", url_prefix: str | None = None) -> DataFrame:
    """One JSON result line per run from a written-file manifest (key, pos, name, path, size, error_type, message).

    A run's files, in ``pos`` order, become one ``array`` output of ``file``
    outputs (with a URL when ``url_prefix`` is given); a run with an error
    gets null outputs and the error.  Files per run are few (a model's
    outputs for one request), so each run's list is gathered in one group.
    """
    url = F.concat(F.lit(url_prefix), F.col("path")) if url_prefix else F.lit(None).cast("string")
    file_struct = F.struct(F.col("name"), F.col("path"), url.alias("url"), F.col("size").cast("bigint").alias("size"))
    per_run = manifest.groupBy(key).agg(
        F.array_sort(F.collect_list(F.when(F.col("path").isNotNull(), F.struct(F.col("pos"), file_struct.alias("f"))))).alias("files"),
        F.max_by(F.struct("error_type", "message"), F.col("error_type").isNotNull()).alias("err"),
    )
    file_outputs = F.transform("files", lambda x: F.struct(F.lit("file").alias("type"), F.lit(None).cast("string").alias("value"),
                                                            x["f"].alias("file")))
    outputs = F.array(F.struct(F.lit("array").alias("type"), file_outputs.alias("value")))
    error = F.struct(F.col("err.error_type").alias("type"), F.col("err.message").alias("message"),
                     F.lit(None).cast("string").alias("traceback"))
    failed = F.col("err.error_type").isNotNull()
    record = F.struct(F.when(~failed, outputs).alias("outputs"), F.when(failed, error).alias("error"))
    return per_run.select(key, F.to_json(record, {"ignoreNullFields": "false"}).alias("line"))
