"""Run state from state-change events: status table, completion and lateness reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowscore.functions.time import seconds_between, utc_date
from rowscore.session import cut_lineage
from rowscore.sources.keyed import read_keyed, upsert

# Run states in lifecycle order; the last four end a run.
RUN_STATES = (
    "created", "routing", "queued", "running",
    "completed", "failed", "no_resources_available", "node_preempted",
)
TERMINAL_STATES = ("completed", "failed", "no_resources_available", "node_preempted")


def normalize_state(state: Column) -> Column:
    """Exact state names are kept; anything else (wrong case, unknown names) is ``unknown``."""
    return F.when(state.isin(*RUN_STATES), state).otherwise(F.lit("unknown"))


def run_events(transitions: DataFrame) -> DataFrame:
    """State changes as run_id and ``event``: time, seq and the normalised state."""
    return transitions.select("run_id", F.struct("time", "seq", normalize_state(F.col("new_state")).alias("state")).alias("event"))


def _histories(events: DataFrame) -> DataFrame:
    """Each run's distinct events in order.

    Repeated copies of an event (same ``seq``) collapse in a set that Spark
    builds map-side, so the only shuffle is the one on ``run_id``; a run's
    history is bounded by its lifecycle.
    """
    return events.groupBy("run_id").agg(F.array_sort(F.collect_set("event")).alias("events"))


def _status(histories: DataFrame) -> DataFrame:
    states = F.transform("events", lambda e: e["state"])
    times = F.transform("events", lambda e: e["time"])
    return histories.select(
        "run_id",
        states.alias("states"),
        F.element_at(states, -1).alias("current_state"),
        F.array_min(times).alias("first_time"),
        F.array_max(times).alias("last_time"),
        F.element_at(states, -1).isin(*TERMINAL_STATES).alias("is_terminal"),
        F.size("events").cast("int").alias("n_events"),
    )


def track_run_states(transitions: DataFrame) -> DataFrame:
    """One status row per run: ordered state history, current state, time span, terminal flag."""
    return _status(_histories(run_events(transitions)))


# What a maintained status table keeps of each run.
HISTORY = "run_id string, events array<struct<time:timestamp,seq:bigint,state:string>>"


def update_run_states(transitions: DataFrame, table: str, parts: int = 64) -> int:
    """Add newly arrived state changes to the status table at ``table``; returns how many of its parts were rewritten.

    Events may come in any order and more than once: those that the table
    has already change nothing, so a batch can be repeated after a stop.
    """
    def events_of(histories: DataFrame) -> DataFrame:
        return histories.select("run_id", F.explode("events").alias("event"))

    return upsert(
        cut_lineage(run_events(transitions).distinct()), table, HISTORY, "run_id",
        lambda old, new: new.join(events_of(old), ["run_id", "event"], "left_anti"),
        lambda old, new: _histories(events_of(old).union(new)), parts,
    )


def read_run_states(spark: SparkSession, table: str) -> DataFrame:
    """The status rows of a maintained table, as ``track_run_states`` gives them for all its events."""
    return _status(read_keyed(spark, table, HISTORY))


def latest_event_time(transitions: DataFrame) -> _dt.datetime | None:
    """The largest event time seen: the clock against which open runs time out."""
    return transitions.agg(F.max("time")).first()[0]


def poll_run_completion(transitions: DataFrame, timeout_s: int = 300, as_of: _dt.datetime | None = None) -> DataFrame:
    """Each run's terminal state if it came within ``timeout_s`` of its first event, else a timeout.

    The clock is event time: a run times out once some event at or after its
    deadline has been seen (``as_of``, the largest event time by default).
    Runs still inside their deadline get no row.
    """
    if as_of is None:
        as_of = latest_event_time(transitions)
    terminal = F.col("new_state").isin(*TERMINAL_STATES)
    per_run = transitions.groupBy("run_id").agg(
        F.min("time").alias("first_time"),
        F.min(F.when(terminal, F.struct("time", "seq", "new_state"))).alias("t"),
    )
    deadline = F.timestamp_micros(F.unix_micros(F.col("first_time")) + F.lit(timeout_s * 1_000_000))
    in_time = F.col("t").isNotNull() & (F.col("t.time") <= deadline)
    timed_out = deadline <= F.lit(as_of) if as_of is not None else F.lit(False)
    out = per_run.select(
        "run_id",
        "first_time",
        F.when(in_time, F.col("t.new_state")).when(timed_out, F.lit("timeout")).alias("final_state"),
        F.when(in_time, F.col("t.time")).when(timed_out, deadline).alias("resolved_at"),
    )
    return out.where(F.col("final_state").isNotNull())


def distinct_events(transitions: DataFrame) -> DataFrame:
    """One row per event (``seq``), whatever the number of delivered copies."""
    first = F.min(F.struct("run_id", "time", "recorded_at", "new_state"))
    return transitions.groupBy("seq").agg(first.alias("e")).select("seq", "e.*")


def late_transition_report(transitions: DataFrame, late_after_s: float = 600.0) -> DataFrame:
    """Per UTC day of event time: events, events recorded more than ``late_after_s`` late, worst lag."""
    ev = distinct_events(transitions).withColumn("lag", seconds_between(F.col("recorded_at"), F.col("time")))
    return ev.groupBy(utc_date(F.col("time")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(F.when(F.col("lag") > late_after_s, 1).otherwise(0)).cast("bigint").alias("n_late"),
        F.max("lag").alias("max_lag_s"),
    )


def queue_wait_percentiles(transitions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of creation: runs and approximate p50/p90/p99 of the wait from created to running."""
    per_run = transitions.groupBy("run_id").agg(
        F.min(F.when(F.col("new_state") == "created", F.col("time"))).alias("created"),
        F.min(F.when(F.col("new_state") == "running", F.col("time"))).alias("running"),
    )
    waits = per_run.withColumn("wait", seconds_between(F.col("running"), F.col("created"))).where(
        F.col("wait").isNotNull() & (F.col("wait") >= 0)
    )
    q = F.percentile_approx("wait", [0.5, 0.9, 0.99], accuracy)
    return waits.groupBy(utc_date(F.col("created")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_runs"), q.alias("q")
    ).select("day", "n_runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
