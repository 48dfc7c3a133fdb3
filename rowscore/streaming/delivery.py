"""Delivery of each run's result exactly once, to a sink or to its callback address."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowscore.operators.requests import score_outcomes
from rowscore.operators.validation import bind_requests
from rowscore.sources.keyed import read_if_present
from rowscore.streaming.stateful import first_copies, marked_copies


def _delivered(spark: SparkSession, sink: str, batch_id: int) -> DataFrame:
    done = read_if_present(spark, sink, "run_id string, batch long")
    return done.where(F.col("batch") != batch_id).select("run_id").distinct()


def score_requests_stream(requests: DataFrame, models: DataFrame, aliases: DataFrame, sink: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score a request stream and deliver each run's result once to ``sink``.

    ``requests`` is a streaming DataFrame.  Models and aliases are static
    lookups read when the query starts.  A request that fails validation
    becomes an ``input_error`` row and never stops the stream.  Runs already
    scored are known from the stream's own state, so the sink is never read,
    and a micro-batch that is repeated after a stop rewrites its own folder.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        scored = score_outcomes(bind_requests(first_copies(batch), models, aliases, dedupe=False))
        scored.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={batch_id}")

    w = marked_copies(requests).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def run_stateful_to_sink(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append a stateful stream's final rows to a Parquet sink (exactly once through the checkpoint)."""
    return (
        stream.writeStream.format("parquet").outputMode("append")
        .option("path", sink).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def deliver_callbacks(kept_requests: DataFrame, latest: DataFrame, outbox: str, run_id_batch: int,
                      send: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Deliver each finished async run's latest result once to its callback address.

    ``kept_requests`` is one request per run, ``latest`` one result per run.
    Eligible runs are async with a callback URL and a result, minus runs the
    outbox already holds.  ``send`` performs delivery and returns the rows it
    could not deliver (column ``run_id``); those stay out of the outbox and
    are retried on the next call.  The outbox is written per delivery round,
    so rerunning a round rewrites the same rows.
    """
    eligible = kept_requests.where(F.col("async_run") & F.col("callback_url").isNotNull()).select("run_id", "callback_url")
    ready = eligible.join(latest.select("run_id", F.col("error.type").alias("error_type"), "outputs"), "run_id")
    done = _delivered(ready.sparkSession, outbox, run_id_batch)
    todo = ready.join(done, "run_id", "left_anti")
    if send is not None:
        failed = send(todo).select("run_id")
        todo = todo.join(failed, "run_id", "left_anti")
    todo.write.mode("overwrite").parquet(f"{outbox.rstrip('/')}/batch={run_id_batch}")
    return todo.sparkSession.read.parquet(outbox).drop("batch")


PLANNED = "run_id string, attempt int, callback_url string"
ATTEMPTS = PLANNED + ", status int, delivered boolean, error string"
# Calls that one task has open at a time, so that a slow address holds up few others.
OPEN_CALLS = 32


def post_result(run_id: str, attempt: int, url: str, body: str) -> int:
    """Send a result to its callback address; the headers let the receiver drop repeats of an attempt."""
    headers = {"Content-Type": "application/json", "Run-Id": run_id, "Attempt": str(attempt)}
    try:
        with urlopen(Request(url, body.encode(), headers), timeout=10) as reply:
            return reply.status
    except HTTPError as refused:
        return refused.code


def attempt_callbacks(ready: DataFrame, journal: str, call: Callable[[str, int, str, str], int] = post_result, rounds: int = 10) -> DataFrame:
    """Call every run's callback address until it accepts, at most ``rounds`` times; returns the record of all attempts.

    ``ready`` holds run_id, callback_url and ``body``, one row per run.
    ``call(run_id, attempt, url, body)`` returns an HTTP status.  Attempts are
    written to ``journal`` before they are made and again with their outcome.
    After a stop, attempts without an outcome are made again under the same
    number, and accepted runs are left alone.
    """
    spark = ready.sparkSession

    def make_calls(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def outcome(row) -> tuple:
            try:
                status, error = call(row.run_id, row.attempt, row.callback_url, row.body), None
            except Exception as failure:  # an address that can't be reached is an outcome like any other
                status, error = None, repr(failure)
            accepted = status is not None and 200 <= status < 300
            return row.run_id, row.attempt, row.callback_url, status, accepted, error if status is None or accepted else f"HTTP {status}"

        with ThreadPoolExecutor(OPEN_CALLS) as pool:
            for frame in frames:
                made = pd.DataFrame(list(pool.map(outcome, frame.itertuples())), columns=["run_id", "attempt", "callback_url", "status", "delivered", "error"])
                yield made.astype({"status": "Int32"})

    for _ in range(rounds):
        made = read_if_present(spark, f"{journal}/made", ATTEMPTS)
        last = made.groupBy("run_id").agg(F.max("attempt").alias("last"), F.max("delivered").alias("done"))
        waiting = read_if_present(spark, f"{journal}/planned", PLANNED).join(made, ["run_id", "attempt"], "left_anti")
        if waiting.isEmpty():
            todo = ready.join(last, "run_id", "left").where(~F.coalesce("done", F.lit(False)) & (F.coalesce("last", F.lit(0)) < rounds))
            todo.select("run_id", (F.coalesce("last", F.lit(0)) + 1).cast("int").alias("attempt"), "callback_url").write.mode("append").parquet(f"{journal}/planned")
            waiting = read_if_present(spark, f"{journal}/planned", PLANNED).join(made, ["run_id", "attempt"], "left_anti")
            if waiting.isEmpty():
                break
        calls = waiting.distinct().join(ready.select("run_id", "body"), "run_id")
        calls.mapInPandas(make_calls, ATTEMPTS).write.mode("append").parquet(f"{journal}/made")
    # A task that was repeated may have recorded its attempts twice.
    return read_if_present(spark, f"{journal}/made", ATTEMPTS).dropDuplicates(["run_id", "attempt"])
