"""Jobs over delivered results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowscore.errors import STEP_ERROR
from rowscore.operators import outcomes
from rowscore.plans.requests import _kept_with_family
from rowscore.sources.results import ingest_results
from rowscore.sources.tables import read_table


def ingest_run_results(spark: SparkSession, root: str) -> DataFrame:
    """Typed result table: latest copy per run, UTC times, output tags and file URLs."""
    return ingest_results(read_table(spark, root, "run_results"))


def classify_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Run counts per outcome with the outcome's HTTP status."""
    return outcomes.classify_outcomes(read_table(spark, root, "run_results"))


def classify_media(spark: SparkSession, root: str) -> DataFrame:
    """Every file output and inline base64 payload labelled image, audio, video or other."""
    return outcomes.classify_media(read_table(spark, root, "run_results")).drop("url")


def output_volume_by_kind(spark: SparkSession, root: str) -> DataFrame:
    """Count, total and largest size of output files per media kind."""
    return outcomes.output_volume_by_kind(read_table(spark, root, "run_results"))


def exception_signatures(spark: SparkSession, root: str) -> DataFrame:
    """Failed runs per exception class."""
    return outcomes.exception_signatures(read_table(spark, root, "run_results"))


def orphan_runs(spark: SparkSession, root: str) -> DataFrame:
    """Requests without results and results without requests."""
    return outcomes.orphan_runs(read_table(spark, root, "run_requests"), read_table(spark, root, "run_results"))


def outcome_report_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily runs per model family and outcome."""
    return outcomes.outcome_report_daily(_kept_with_family(spark, root), read_table(spark, root, "run_results"))


# The latest delivered copy of each run (DuckDB), shared by the reference SQL below.
_LATEST_RESULTS = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY updated_at DESC, created_at DESC,
             outputs DESC NULLS LAST, error.type DESC NULLS LAST, error.message DESC NULLS LAST,
             error.traceback DESC NULLS LAST) AS rn
    FROM run_results
  ) WHERE rn = 1
)"""

# Reference SQL (DuckDB) for classify_outcomes.
OUTCOME_COUNTS_SQL = "WITH" + _LATEST_RESULTS + f"""
SELECT outcome,
       CASE WHEN outcome IN ('success', '{STEP_ERROR}', 'startup_error') THEN 200
            WHEN outcome = 'input_error' THEN 400 ELSE 500 END AS status,
       count(*) AS n_runs
FROM (SELECT CASE WHEN error IS NULL THEN 'success' ELSE error.type END AS outcome FROM latest)
GROUP BY outcome
"""

# Reference SQL (DuckDB) for exception_signatures.
EXCEPTION_SIGNATURES_SQL = "WITH" + _LATEST_RESULTS + f"""
SELECT CASE WHEN position('(' IN error.message) > 1 THEN substr(error.message, 1, position('(' IN error.message) - 1)
            ELSE error.message END AS signature,
       count(*) AS n_runs, count(error.traceback) AS with_traceback
FROM latest WHERE error.type = '{STEP_ERROR}'
GROUP BY 1
"""

# Reference SQL (DuckDB) for orphan_runs.
UNMATCHED_RUNS_SQL = """
WITH q AS (SELECT run_id, min(received_at) AS at FROM run_requests GROUP BY run_id),
r AS (SELECT run_id, min(created_at) AS c FROM run_results GROUP BY run_id)
SELECT q.run_id, 'no_result' AS side, timezone('UTC', q.at) AS at FROM q ANTI JOIN r ON q.run_id = r.run_id
UNION ALL
SELECT r.run_id, 'no_request', make_timestamp(CAST(floor(r.c * 1000000) AS BIGINT)) FROM r ANTI JOIN q ON q.run_id = r.run_id
"""

# Reference SQL (DuckDB) for outcome_report_daily.
DAILY_OUTCOMES_SQL = "WITH" + _LATEST_RESULTS + """,
kept AS (
  SELECT run_id, received_at, target FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id
                ORDER BY received_at, inputs, async_run, callback_url NULLS FIRST, target) AS rn
    FROM run_requests) WHERE rn = 1
),
al AS (SELECT a.alias, min(a.model_id) AS model_id FROM aliases a JOIN models m ON a.model_id = m.model_id GROUP BY a.alias),
routed AS (
  SELECT k.run_id, CAST(timezone('UTC', k.received_at) AS DATE) AS day, coalesce(m.model_id, al.model_id) AS model_id
  FROM kept k LEFT JOIN models m ON k.target = m.model_id LEFT JOIN al ON k.target = al.alias
)
SELECT r.day, m.family, coalesce(CASE WHEN l.run_id IS NULL THEN NULL WHEN l.error IS NULL THEN 'success' ELSE l.error.type END,
                                 'no_result') AS outcome,
       count(*) AS n_runs
FROM routed r LEFT JOIN models m ON r.model_id = m.model_id LEFT JOIN latest l ON r.run_id = l.run_id
GROUP BY 1, 2, 3
"""

# Output elements of the latest copies whose outputs parse as a JSON list (DuckDB), shared below.
_OUTPUT_ELEMENTS = _LATEST_RESULTS + """,
o AS (
  SELECT run_id, outputs FROM latest
  WHERE coalesce(CASE WHEN json_valid(outputs) THEN json_type(outputs::JSON) = 'ARRAY' END, false)
),
e AS (
  SELECT run_id, g.i AS pos, json_extract(outputs, '$[' || g.i || ']') AS el
  FROM o, LATERAL (SELECT unnest(range(CAST(json_array_length(outputs::JSON) AS BIGINT))) AS i) g
),
x AS (
  SELECT run_id, pos, json_extract_string(el, '$.type') AS type, json_extract_string(el, '$.file.path') AS path,
         json_type(el, '$.value') AS vtype, json_extract_string(el, '$.value') AS value,
         TRY_CAST(json_extract_string(el, '$.file.size') AS BIGINT) AS fsize,
         json_extract_string(el, '$.file.url') AS url
  FROM e
),
m AS (
  SELECT run_id, pos, type, value, fsize, url,
         CASE WHEN contains(string_split(path, '/')[-1], '.')
              THEN lower(string_split(string_split(path, '/')[-1], '.')[-1]) END AS ext
  FROM x
  WHERE type = 'file' OR (type = 'string' AND vtype = 'VARCHAR' AND starts_with(value, 'data:') AND contains(value, ';base64,'))
),
k AS (
  SELECT run_id, pos, type = 'file' AS is_file,
         CASE WHEN type = 'file' THEN ext END AS ext,
         CASE WHEN type = 'file' THEN
                CASE WHEN ext IN ('png', 'jpg', 'jpeg') THEN 'image'
                     WHEN ext IN ('wav', 'mp3', 'ogg', 'flac', 'm4a', 'aac', 'opus', 'wma') THEN 'audio'
                     WHEN ext IN ('mp4', 'mov', 'wmv', 'flv', 'avi', 'avchd', 'webm', 'mkv') THEN 'video'
                     ELSE 'other' END
              WHEN regexp_extract(value, '^data:([^/;,]*)', 1) IN ('image', 'audio', 'video')
                THEN regexp_extract(value, '^data:([^/;,]*)', 1)
              ELSE 'other' END AS kind,
         CASE WHEN type = 'file' THEN fsize END AS size,
         url
  FROM m
)"""

# Reference SQL (DuckDB) for classify_media.
MEDIA_KINDS_SQL = "WITH" + _OUTPUT_ELEMENTS + """
SELECT run_id, CAST(pos AS INTEGER) AS pos, ext, kind, NOT is_file AS inline, size FROM k
"""

# Reference SQL (DuckDB) for output_volume_by_kind.
OUTPUT_VOLUME_SQL = "WITH" + _OUTPUT_ELEMENTS + """
SELECT kind, count(*) AS n_files, sum(size) AS total_bytes, max(size) AS max_bytes,
       count(*) FILTER (WHERE url IS NULL) AS n_without_url
FROM k WHERE is_file GROUP BY kind
"""

# Reference SQL (DuckDB) for ingest_run_results.
TYPED_RESULTS_SQL = "WITH" + _LATEST_RESULTS + """,
p AS (
  SELECT *, coalesce(CASE WHEN json_valid(outputs) THEN json_type(outputs::JSON) = 'ARRAY' END, false) AS is_list
  FROM latest
),
n AS (
  SELECT *, CASE WHEN is_list THEN CAST(json_array_length(outputs::JSON) AS BIGINT) END AS n FROM p
),
t AS (
  SELECT *,
         CASE WHEN is_list THEN list_transform(range(n), lambda i: json_extract_string(outputs, '$[' || i || '].type')) END AS types,
         CASE WHEN is_list THEN list_transform(
                list_filter(range(n), lambda i: json_extract_string(outputs, '$[' || i || '].type') = 'file'),
                lambda i: json_extract_string(outputs, '$[' || i || '].file.url')) END AS urls
  FROM n
)
SELECT run_id,
       make_timestamp(CAST(floor(created_at * 1000000) AS BIGINT)) AS created_at,
       make_timestamp(CAST(floor(updated_at * 1000000) AS BIGINT)) AS updated_at,
       error.type AS error_type,
       CAST(n AS INTEGER) AS n_outputs,
       types AS output_types,
       urls AS file_urls,
       (outputs IS NOT NULL AND NOT is_list) OR coalesce(list_count(urls) < len(urls), false) AS bad_outputs
FROM t
"""


def ingest_result_table(spark: SparkSession, results_path: str, out_root: str) -> DataFrame:
    """Write the typed results table (``results``) and the quarantine of results whose outputs do not
    parse or name a file without a URL (``quarantine``, with the raw outputs) below ``out_root``."""
    import os

    from pyspark.sql import functions as F

    raw = spark.read.parquet(results_path)
    typed_path = os.path.join(out_root, "results")
    ingest_results(raw).write.mode("overwrite").parquet(typed_path)
    typed = spark.read.parquet(typed_path)
    bad = typed.where(F.col("bad_outputs")).select("run_id")
    latest = raw.join(bad, "run_id", "left_semi")
    from rowscore.sources.results import latest_results

    latest_results(latest).select("run_id", "outputs").write.mode("overwrite").parquet(os.path.join(out_root, "quarantine"))
    return typed
