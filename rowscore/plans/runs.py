"""Jobs over run state changes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rowscore.operators import run_records, run_states
from rowscore.plans.logs import LOG_ENTRIES_SQL
from rowscore.plans.results import _LATEST_RESULTS
from rowscore.session import job_folder
from rowscore.sources.tables import read_table


def track_run_states(spark: SparkSession, root: str) -> DataFrame:
    """One status row per run from its state-change events."""
    return run_states.track_run_states(read_table(spark, root, "run_transitions"))


def poll_run_completion(spark: SparkSession, root: str) -> DataFrame:
    """Each run's terminal state, or a timeout 300 s after its first event."""
    return run_states.poll_run_completion(read_table(spark, root, "run_transitions"), 300)


def late_transition_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day: events, events more than ten minutes late, and the worst lag."""
    return run_states.late_transition_report(read_table(spark, root, "run_transitions"))


def queue_wait_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per day: approximate percentiles of the wait from created to running."""
    return run_states.queue_wait_percentiles(read_table(spark, root, "run_transitions"))


def build_run_records(spark: SparkSession, root: str) -> DataFrame:
    """Write the full record of every run below the checkpoint folder and read it back."""
    name = f"run_parts_{uuid.uuid4().hex}"
    tables = [read_table(spark, root, t) for t in ("run_requests", "run_results", "run_transitions", "log_lines")]
    parts = run_records.gather_run_parts(*tables, name, job_folder(spark, name))
    records = run_records.run_records(parts, read_table(spark, root, "models"), read_table(spark, root, "aliases"))
    path = job_folder(spark, f"run_records_{uuid.uuid4().hex}")
    records.write.parquet(path)
    return spark.read.schema(records.schema).parquet(path)


def report_gpu_time(spark: SparkSession, root: str) -> DataFrame:
    """Runs, busy time and accelerator time per model owner and day."""
    return run_records.gpu_time(*[read_table(spark, root, t) for t in ("run_requests", "run_transitions", "models", "aliases")])


# Each run's first request and the model that it resolves to (DuckDB), shared by the reference SQL below.
_ROUTED = """
kept AS (
  SELECT run_id, received_at, inputs, target FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id
                ORDER BY received_at, inputs, async_run, callback_url NULLS FIRST, target) AS rn
    FROM run_requests) WHERE rn = 1
),
al AS (SELECT a.alias, min(a.model_id) AS model_id FROM aliases a JOIN models m ON a.model_id = m.model_id GROUP BY a.alias),
routed AS (
  SELECT k.*, coalesce(m.model_id, al.model_id) AS model_id
  FROM kept k LEFT JOIN models m ON k.target = m.model_id LEFT JOIN al ON k.target = al.alias
)"""

# Reference SQL (DuckDB) for track_run_states.
RUN_STATUS_SQL = """
WITH ev AS (
  SELECT DISTINCT run_id, seq, time,
         CASE WHEN new_state IN ('created', 'routing', 'queued', 'running', 'completed', 'failed',
                                 'no_resources_available', 'node_preempted') THEN new_state ELSE 'unknown' END AS state
  FROM run_transitions
), agg AS (
  SELECT run_id, list(state ORDER BY time, seq, state) AS states, min(time) AS first_time, max(time) AS last_time,
         CAST(count(*) AS INTEGER) AS n_events
  FROM ev GROUP BY run_id
)
SELECT run_id, states, states[len(states)] AS current_state, first_time, last_time,
       states[len(states)] IN ('completed', 'failed', 'no_resources_available', 'node_preempted') AS is_terminal,
       n_events
FROM agg
"""

# Reference SQL (DuckDB) for poll_run_completion.
RUN_COMPLETION_SQL = """
WITH ev AS (SELECT DISTINCT run_id, seq, time, new_state FROM run_transitions),
mx AS (SELECT max(time) AS t FROM ev),
per AS (SELECT run_id, min(time) AS first_time, min(time) + INTERVAL 300 SECOND AS deadline FROM ev GROUP BY run_id),
term AS (
  SELECT run_id, time, new_state FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY time, seq) AS rn FROM ev
    WHERE new_state IN ('completed', 'failed', 'no_resources_available', 'node_preempted')) WHERE rn = 1
), res AS (
  SELECT p.run_id, p.first_time,
         CASE WHEN t.time <= p.deadline THEN t.new_state WHEN p.deadline <= mx.t THEN 'timeout' END AS final_state,
         CASE WHEN t.time <= p.deadline THEN t.time WHEN p.deadline <= mx.t THEN p.deadline END AS resolved_at
  FROM per p LEFT JOIN term t ON p.run_id = t.run_id CROSS JOIN mx
)
SELECT * FROM res WHERE final_state IS NOT NULL
"""

# Reference SQL (DuckDB) for late_transition_report.
LATE_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT seq, time, recorded_at FROM run_transitions),
l AS (SELECT time, (epoch_us(recorded_at) - epoch_us(time)) / 1000000.0 AS lag FROM ev)
SELECT CAST(timezone('UTC', time) AS DATE) AS day, count(*) AS n_events,
       sum(CASE WHEN lag > 600 THEN 1 ELSE 0 END) AS n_late, max(lag) AS max_lag_s
FROM l GROUP BY 1
"""

# Reference SQL (DuckDB) for build_run_records.
RUN_RECORDS_SQL = "WITH" + _LATEST_RESULTS + "," + _ROUTED + f""",
st AS ({RUN_STATUS_SQL}),
e AS ({LOG_ENTRIES_SQL}),
n AS (SELECT run_id, count(*) AS n_log_entries FROM e WHERE run_id IS NOT NULL GROUP BY run_id),
ids AS (SELECT run_id FROM routed UNION SELECT run_id FROM latest UNION SELECT run_id FROM st),
t AS (
  SELECT i.run_id, r.model_id, r.inputs, l.outputs, l.error, l.run_id IS NOT NULL AS delivered, st.current_state, n.n_log_entries,
         timezone('UTC', r.received_at) AS received_at, timezone('UTC', st.first_time) AS first_time, timezone('UTC', st.last_time) AS last_time,
         make_timestamp(CAST(floor(l.created_at * 1000000) AS BIGINT)) AS made, make_timestamp(CAST(floor(l.updated_at * 1000000) AS BIGINT)) AS changed
  FROM ids i LEFT JOIN routed r ON i.run_id = r.run_id LEFT JOIN latest l ON i.run_id = l.run_id
  LEFT JOIN st ON i.run_id = st.run_id LEFT JOIN n ON i.run_id = n.run_id
)
SELECT run_id, model_id,
       coalesce(current_state, CASE WHEN NOT delivered THEN 'unknown' WHEN error IS NULL THEN 'completed' ELSE 'failed' END) AS state,
       least(received_at, first_time, made) AS created_at,
       greatest(least(received_at, first_time, made), last_time, changed) AS updated_at,
       inputs, outputs, error.type AS error_type, coalesce(n_log_entries, 0) AS n_log_entries
FROM t
"""

# Reference SQL (DuckDB) for report_gpu_time.
GPU_TIME_SQL = "WITH" + _ROUTED + """,
ev AS (SELECT DISTINCT run_id, seq, time, new_state FROM run_transitions),
s AS (SELECT run_id, min(time) AS started FROM ev WHERE new_state = 'running' GROUP BY run_id),
b AS (
  SELECT s.run_id, s.started, (epoch_us(min(ev.time)) - epoch_us(s.started)) / 1000000.0 AS busy
  FROM s JOIN ev ON s.run_id = ev.run_id AND ev.time >= s.started
  WHERE ev.new_state IN ('completed', 'failed', 'no_resources_available', 'node_preempted') GROUP BY s.run_id, s.started
)
SELECT split_part(m.name, '/', 1) AS owner, CAST(timezone('UTC', b.started) AS DATE) AS day, count(*) AS n_runs,
       sum(b.busy) AS busy_seconds, sum(b.busy * coalesce(len(m.gpus), 0)) AS gpu_seconds
FROM b JOIN routed r ON b.run_id = r.run_id JOIN models m ON r.model_id = m.model_id GROUP BY 1, 2
"""
