"""Outcome reports over delivered results and requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowscore.errors import OUTCOME_STATUS, STEP_ERROR
from rowscore.functions.time import epoch_seconds_to_ts, utc_date
from rowscore.sources.results import latest_results, parse_outputs

# Media kind by lower-cased file extension.
IMAGE_EXTENSIONS = ("png", "jpg", "jpeg")
AUDIO_EXTENSIONS = ("wav", "mp3", "ogg", "flac", "m4a", "aac", "opus", "wma")
VIDEO_EXTENSIONS = ("mp4", "mov", "wmv", "flv", "avi", "avchd", "webm", "mkv")


def outcome_of(error: Column) -> Column:
    """``success`` when there is no error, else the error's type."""
    return F.when(error.isNull(), F.lit("success")).otherwise(error["type"])


def status_of(outcome: Column) -> Column:
    """HTTP status of an outcome: 200, 400 for input errors, 500 for anything else."""
    expr = F.lit(500)
    for name, status in OUTCOME_STATUS.items():
        expr = F.when(outcome == name, F.lit(status)).otherwise(expr)
    return expr


def classify_outcomes(results: DataFrame) -> DataFrame:
    """Run counts per outcome of the latest delivered copy, with the outcome's status."""
    latest = latest_results(results).withColumn("outcome", outcome_of(F.col("error")))
    return latest.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_runs")).select(
        "outcome", status_of(F.col("outcome")).cast("int").alias("status"), "n_runs"
    )


def media_kind(ext: Column) -> Column:
    return (
        F.when(ext.isin(*IMAGE_EXTENSIONS), F.lit("image"))
        .when(ext.isin(*AUDIO_EXTENSIONS), F.lit("audio"))
        .when(ext.isin(*VIDEO_EXTENSIONS), F.lit("video"))
        .otherwise(F.lit("other"))
    )


def file_extension(path: Column) -> Column:
    """Lower-cased text after the last '.' of the last '/' segment; null without a '.'."""
    name = F.substring_index(path, "/", -1)
    return F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1)))


def media_label(o: Column) -> Column:
    """Media kind of one output element: file outputs by extension, inline ``data:...;base64,`` by type.

    Null when the output is neither a file nor an inline base64 payload.
    """
    value = F.try_variant_get(o["value"], "$", "string")
    is_string = F.schema_of_variant(o["value"]) == "STRING"
    inline = F.coalesce((o["type"] == "string") & is_string & value.startswith("data:") & value.contains(";base64,"), F.lit(False))
    is_file = F.coalesce(o["type"] == "file", F.lit(False))
    ext = file_extension(o["file"]["path"])
    major = F.regexp_extract(value, r"^data:([^/;,]*)", 1)
    inline_kind = F.when(major.isin("image", "audio", "video"), major).otherwise(F.lit("other"))
    label = F.struct(
        F.when(is_file, ext).alias("ext"),
        F.when(is_file, media_kind(ext)).otherwise(inline_kind).alias("kind"),
        (~is_file).alias("inline"),
        F.when(is_file, o["file"]["size"]).alias("size"),
        F.when(is_file, o["file"]["url"]).alias("url"),
    )
    return F.when(is_file | inline, label)


def classify_media(results: DataFrame) -> DataFrame:
    """Every file output, and every inline ``data:...;base64,`` string, with its media kind."""
    latest = latest_results(results).withColumn("outs", parse_outputs(F.col("outputs")))
    rows = latest.select("run_id", F.posexplode("outs").alias("pos", "o"))
    rows = rows.select("run_id", "pos", media_label(F.col("o")).alias("m")).where(F.col("m").isNotNull())
    return rows.select("run_id", F.col("pos").cast("int").alias("pos"), "m.ext", "m.kind", "m.inline", "m.size", "m.url")


def latest_media_outputs(records: DataFrame, results: DataFrame) -> DataFrame:
    """Per run and output position, the latest media output and its kind.

    Streamed records replace each other in line order and a delivered
    result replaces them all, so each position keeps its newest value: the
    progressive images of a stream end as the final one.  One shuffle on
    (run_id, pos), combined map-side.
    """
    from rowscore.operators.streams import RECORD_SCHEMA

    rec = records.where(F.col("error").isNull()).select(
        "run_id", "line_no", F.from_json("record", RECORD_SCHEMA)["outputs"].alias("outs"))
    streamed = rec.select("run_id", F.lit(0).alias("src"), F.col("line_no").cast("long").alias("at"),
                          F.posexplode("outs").alias("pos", "o"))
    latest = latest_results(results).select("run_id", parse_outputs(F.col("outputs")).alias("outs"))
    delivered = latest.select("run_id", F.lit(1).alias("src"), F.lit(0).cast("long").alias("at"),
                              F.posexplode("outs").alias("pos", "o"))
    labelled = streamed.unionByName(delivered).select(
        "run_id", "pos", "src", "at", F.col("o.type").alias("type"), F.col("o.file.path").alias("path"),
        media_label(F.col("o")).alias("m"))
    newest = labelled.groupBy("run_id", "pos").agg(
        F.max(F.struct("src", "at", "type", "path", "m")).alias("n"), F.count(F.lit(1)).alias("n_versions"))
    kept = newest.where(F.col("n.m").isNotNull())
    return kept.select(
        "run_id", F.col("pos").cast("int").alias("pos"),
        F.when(F.col("n.src") == 1, F.lit("result")).otherwise(F.lit("stream")).alias("source"),
        F.col("n_versions").cast("int").alias("n_versions"), F.col("n.type").alias("type"), F.col("n.path").alias("path"),
        "n.m.ext", "n.m.kind", "n.m.inline", "n.m.size", "n.m.url",
    )


def output_volume_by_kind(results: DataFrame) -> DataFrame:
    """File outputs per media kind: count, total and largest size, and how many lack a URL."""
    files = classify_media(results).where(~F.col("inline"))
    return files.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size").alias("total_bytes"),
        F.max("size").alias("max_bytes"),
        F.sum(F.when(F.col("url").isNull(), 1).otherwise(0)).cast("bigint").alias("n_without_url"),
    )


def exception_signatures(results: DataFrame) -> DataFrame:
    """Failed runs grouped by the exception class that starts their error message."""
    latest = latest_results(results).where(F.col("error.type") == STEP_ERROR)
    msg = F.col("error.message")
    head = F.substring_index(msg, "(", 1)
    signature = F.when(msg.contains("(") & (F.length(head) > 0), head).otherwise(msg)
    return latest.groupBy(signature.alias("signature")).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count(F.col("error.traceback")).alias("with_traceback"),
    )


def orphan_runs(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Runs requested without a result, and results without a request."""
    req = requests.groupBy("run_id").agg(F.min("received_at").alias("req_at"))
    res = results.groupBy("run_id").agg(F.min("created_at").alias("res_at"))
    both = req.join(res, "run_id", "full_outer").where(F.col("req_at").isNull() | F.col("res_at").isNull())
    return both.select(
        "run_id",
        F.when(F.col("res_at").isNull(), F.lit("no_result")).otherwise(F.lit("no_request")).alias("side"),
        F.when(F.col("res_at").isNull(), F.col("req_at")).otherwise(epoch_seconds_to_ts(F.col("res_at"))).alias("at"),
    )


def outcome_report_daily(kept_requests: DataFrame, results: DataFrame) -> DataFrame:
    """Daily run counts per model family and outcome; runs without a result are ``no_result``.

    ``kept_requests`` is one routed request per run (with ``family``).  Both
    sides are keyed by ``run_id`` after their own aggregation, so the join
    reuses that partitioning.
    """
    latest = latest_results(results).select("run_id", outcome_of(F.col("error")).alias("outcome"))
    runs = kept_requests.select("run_id", utc_date(F.col("received_at")).alias("day"), "family")
    joined = runs.join(latest, "run_id", "left")
    return joined.groupBy("day", "family", F.coalesce("outcome", F.lit("no_result")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_runs")
    )


def top_targets_hourly(requests: DataFrame, hour: Column, k: int = 5) -> DataFrame:
    """Per hour, the ``k`` targets with most distinct runs (ties by target)."""
    counts = requests.groupBy(hour.alias("hour"), "target").agg(F.countDistinct("run_id").alias("n_runs"))
    w = Window.partitionBy("hour").orderBy(F.desc("n_runs"), F.asc("target"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("hour", F.col("rank").cast("int"), "target", "n_runs")
