"""Full records of runs, and the accelerator time that runs took.

What is known of a run lies in several tables.  ``gather_run_parts`` writes it
once to a table bucketed by run id; building all records from there needs no
further shuffle, and looking up one run reads a single bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowscore.functions.time import epoch_seconds_to_ts, utc_date
from rowscore.operators.routing import resolve_targets
from rowscore.operators.run_states import TERMINAL_STATES, run_events
from rowscore.sources.logs import ingest_container_logs
from rowscore.sources.requests import dedupe_requests, request_copy
from rowscore.sources.results import result_copy


def gather_run_parts(requests: DataFrame, results: DataFrame, transitions: DataFrame, lines: DataFrame,
                     table: str, path: str, buckets: int | None = None) -> DataFrame:
    """Write every request, result and state change, and each run's number of log entries, to a bucketed table.

    ``table`` names it in the session's catalogue and its files go to
    ``path``.  Log entries are counted before they move, so a run that logs
    without end adds one row.  ``buckets`` defaults to the session's shuffle
    partitions.
    """
    spark = requests.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = ingest_container_logs(lines).where("run_id is not null").groupBy("run_id").agg(F.count("*").alias("n_log_entries"))
    parts = (
        requests.select("run_id", request_copy().alias("request"))
        .unionByName(results.select("run_id", result_copy().alias("result")), allowMissingColumns=True)
        .unionByName(run_events(transitions), allowMissingColumns=True)
        .unionByName(entries, allowMissingColumns=True)
    )
    parts.repartition(n, "run_id").write.option("path", path).bucketBy(n, "run_id").sortBy("run_id").saveAsTable(table)
    return spark.table(table)


def run_records(parts: DataFrame, models: DataFrame, aliases: DataFrame) -> DataFrame:
    """One record per run that was requested, changed state or delivered a result.

    A run without state changes is completed or failed by its result, or
    unknown without one.  Missing parts are null.
    """
    last = F.max(F.struct("event.time", "event.seq", "event.state"))
    runs = parts.groupBy("run_id").agg(
        F.min("request").alias("request"), F.max("result").alias("result"), last.alias("last"),
        F.min("event.time").alias("first_time"), F.coalesce(F.sum("n_log_entries"), F.lit(0)).alias("n_log_entries"),
    ).where("request is not null or result is not null or first_time is not null")
    by_result = F.when(F.col("result").isNull(), "unknown").when(F.col("result.error").isNull(), "completed").otherwise("failed")
    created = F.least("request.received_at", "first_time", epoch_seconds_to_ts(F.col("result.created_at")))
    runs = runs.withColumns({"target": F.col("request.target"), "created_at": created})
    return resolve_targets(runs, models, aliases).select(
        "run_id",
        "model_id",
        F.coalesce("last.state", by_result).alias("state"),
        "created_at",
        F.greatest("created_at", "last.time", epoch_seconds_to_ts(F.col("result.updated_at"))).alias("updated_at"),
        F.col("request.inputs").alias("inputs"),
        F.col("result.outputs").alias("outputs"),
        F.col("result.error.type").alias("error_type"),
        "n_log_entries",
    )


def busy_times(transitions: DataFrame) -> DataFrame:
    """Per run: its first start and the microseconds until the first end that isn't before it.

    Runs that never started, or never ended after it, are left out.  Events
    may be repeated and out of order.
    """
    ends = F.collect_set(F.when(F.col("new_state").isin(*TERMINAL_STATES), F.col("time")))
    runs = transitions.groupBy("run_id").agg(F.min(F.when(F.col("new_state") == "running", F.col("time"))).alias("started"), ends.alias("ends"))
    ended = F.array_min(F.filter("ends", lambda t: t >= F.col("started")))
    return runs.select("run_id", "started", (F.unix_micros(ended) - F.unix_micros("started")).alias("busy")).where("busy is not null")


def gpu_time(requests: DataFrame, transitions: DataFrame, models: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per model owner and UTC day of the start: runs, busy seconds, and busy seconds times required devices.

    Time past midnight counts for the day of the start.  Sums are taken in
    whole microseconds, so they don't depend on the order of rows.
    """
    busy = busy_times(transitions).join(dedupe_requests(requests).select("run_id", "target"), "run_id")
    needs = models.select("model_id", F.substring_index("name", "/", 1).alias("owner"), F.coalesce(F.size(F.coalesce("gpus", F.array())), F.lit(0)).alias("devices"))
    rows = resolve_targets(busy, models, aliases).where("model_id is not null").join(needs, "model_id")
    return rows.groupBy("owner", utc_date(F.col("started")).alias("day")).agg(
        F.count("*").alias("n_runs"),
        (F.sum("busy") / 1_000_000).alias("busy_seconds"),
        (F.sum(F.col("busy") * F.col("devices")) / 1_000_000).alias("gpu_seconds"),
    )
