"""Jobs over the request log: routing, decoding, validation, scoring and request reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowscore.errors import INPUT_ERROR
from rowscore.functions.json import (
    INPUT_ELEMENTS,
    RAW_LIST,
    as_object,
    json_kind,
    looks_like_list,
    object_texts,
    wire_tag,
)
from rowscore.functions.text import clean_text as clean_text_column
from rowscore.functions.text import normalize_url
from rowscore.functions.time import utc_date, utc_hour
from rowscore.operators import requests as req_ops
from rowscore.operators.outcomes import top_targets_hourly as top_targets
from rowscore.operators.routing import resolve_targets
from rowscore.operators.routing import route_requests as route
from rowscore.operators.text import apply_prompt_styles as style_prompts
from rowscore.operators.validation import bind_requests
from rowscore.operators.steps import try_map_rows
from rowscore.sources.files import resolve_file_refs
from rowscore.sources.requests import decode_inputs
from rowscore.sources.requests import dedupe_requests as dedupe
from rowscore.sources.tables import read_table


def _catalogue(spark: SparkSession, root: str):
    return read_table(spark, root, "models"), read_table(spark, root, "aliases")


def _bound(spark: SparkSession, root: str) -> DataFrame:
    models, aliases = _catalogue(spark, root)
    return bind_requests(read_table(spark, root, "run_requests"), models, aliases)


def dedupe_requests(spark: SparkSession, root: str) -> DataFrame:
    """One request per run: the first received copy of client retries, with the copy count."""
    return dedupe(read_table(spark, root, "run_requests"))


def route_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every (run_id, target) pair resolved to a model id, by id or alias, or an input error."""
    models, aliases = _catalogue(spark, root)
    return route(read_table(spark, root, "run_requests"), models, aliases)


def score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Batch scoring: one outcome, status and reason per run."""
    return req_ops.score_outcomes(_bound(spark, root))


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    """Inputs of every resolved request bound by position to the declared inputs."""
    return req_ops.bound_inputs(_bound(spark, root))


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Per run: whether every value conforms to its declared type, and the first that does not."""
    return req_ops.conform_report(_bound(spark, root))


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Per run and declared record field: given, null, missing or defaulted, with the value."""
    return req_ops.defaults_report(_bound(spark, root))


def validate_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Per run and field: the first and all broken constraints."""
    return req_ops.constraint_report(_bound(spark, root))


def request_error_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Input errors per model family and first failing check."""
    per_run = req_ops.keep_if(_bound(spark, root).select("family", "reason"), F.col("reason").isNotNull())
    return per_run.groupBy("family", "reason").agg(F.count(F.lit(1)).alias("n_runs"))


def profile_input_types(spark: SparkSession, root: str) -> DataFrame:
    """Rows per input position, record field and inferred wire tag, over every request row."""
    df = decode_inputs(read_table(spark, root, "run_requests").select("inputs")).where("elems is not null")
    zipped = df.select(F.posexplode(F.arrays_zip(F.col("elems").alias("e"), F.col("texts").alias("t"))).alias("pos", "z"))
    v, t = F.col("z.e.value"), F.col("z.t.value")
    vmap, tmap = as_object(v), object_texts(t)
    members = F.transform(F.coalesce(F.map_keys(vmap), F.array().cast("array<string>")),
                          lambda k: F.struct(k.alias("field"), wire_tag(json_kind(F.try_element_at(vmap, k), F.try_element_at(tmap, k))).alias("tag")))
    top = F.struct(F.lit("").alias("field"), wire_tag(json_kind(v, t)).alias("tag"))
    rows = zipped.select("pos", F.explode(F.concat(F.array(top), members)).alias("f"))
    return rows.groupBy(F.col("pos").cast("int").alias("pos"), F.col("f.field").alias("field"), F.col("f.tag").alias("tag")).agg(
        F.count(F.lit(1)).alias("n")
    )


# A JSON member "file_url" whose value is a string; group 1 is the string's escaped content.
FILE_URL_MEMBER = r'"file_url"\s*:\s*"((?:[^"\\]|\\.)*)"'


def normalize_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct file URL found at any depth of request inputs, percent-encoded idempotently."""
    req = read_table(spark, root, "run_requests").select("inputs")
    parsed = req.where(looks_like_list(F.col("inputs")) & F.from_json("inputs", RAW_LIST).isNotNull())
    found = parsed.select(F.explode(F.regexp_extract_all("inputs", F.lit(FILE_URL_MEMBER), 1)).alias("esc"))
    urls = found.select(F.get(F.from_json(F.concat(F.lit('["'), F.col("esc"), F.lit('"]')), "array<string>"), 0).alias("url"))
    return urls.where(F.col("url").isNotNull()).distinct().select("url", normalize_url(F.col("url")).alias("normalized"))


def normalize_request_urls(spark: SparkSession, root: str) -> DataFrame:
    """Requests (retries collapsed) whose inputs name a file URL, with every such URL percent-encoded
    in place at any depth, so that fetchers get valid URLs; the rest of the text is unchanged."""
    from rowscore.functions.text import normalize_payload_urls

    kept = dedupe(read_table(spark, root, "run_requests")).select("run_id", "inputs")
    named = kept.where(F.col("inputs").contains('"file_url"'))
    return named.select("run_id", normalize_payload_urls(F.col("inputs")).alias("inputs"))


def input_size_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Request payload size per model family: rows, largest, approximate p50 and p95."""
    models, aliases = _catalogue(spark, root)
    req = read_table(spark, root, "run_requests").select("target", F.length("inputs").alias("size"))
    routed = resolve_targets(req, models, aliases).join(
        models.select("model_id", "family"), "model_id", "left"
    )
    q = F.percentile_approx("size", [0.5, 0.95], 10_000)
    return routed.groupBy("family").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("size").cast("bigint").alias("max_size"), q.alias("q")
    ).select("family", "n_rows", "max_size", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p95"))


def approx_runs_per_target(spark: SparkSession, root: str) -> DataFrame:
    """Per target and UTC day: exact rows and HyperLogLog estimate of distinct runs."""
    req = read_table(spark, root, "run_requests")
    per = req.groupBy("target", utc_date(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("run_id", 0.01).alias("a")
    )
    return per.select("target", "day", "n_rows", F.least("a", "n_rows").alias("approx_runs"))


def top_targets_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour, the five targets with most distinct runs."""
    req = read_table(spark, root, "run_requests")
    return top_targets(req, utc_hour(F.col("received_at")), 5)


def _kept_with_family(spark: SparkSession, root: str) -> DataFrame:
    models, aliases = _catalogue(spark, root)
    kept = dedupe(read_table(spark, root, "run_requests"))
    return resolve_targets(kept, models, aliases).join(models.select("model_id", "family"), "model_id", "left")


def resolve_input_files(spark: SparkSession, root: str) -> DataFrame:
    """Location and name of every file input: URL, else catalogue path of its remote id, else local path."""
    kept = decode_inputs(dedupe(read_table(spark, root, "run_requests")))
    return resolve_file_refs(kept, read_table(spark, root, "stored_files"))


def text_sources(spark: SparkSession, root: str) -> DataFrame:
    """Summarisation requests with their decoded inputs and where their text comes from.

    ``source`` is ``file`` when the second input is a file, else ``inline``
    when the first is a non-empty string, else null (an input error).
    """
    kept = decode_inputs(_kept_with_family(spark, root).where(F.col("family") == "summarise"))
    kept = kept.where(F.col("n_inputs") == 2)
    second_file = F.coalesce(F.get(F.col("elems"), 1)["type"] == "file", F.lit(False))
    v0 = F.get(F.col("elems"), 0)["value"]
    inline = F.when(F.schema_of_variant(v0) == "STRING", F.try_variant_get(v0, "$", "string"))
    source = F.when(second_file, F.lit("file")).when(F.coalesce(F.length(inline) >= 1, F.lit(False)), F.lit("inline"))
    return kept.select(
        "run_id",
        "elems",
        source.alias("source"),
        F.when(source == "inline", inline).alias("text"),
        F.when(source.isNull(), F.lit(INPUT_ERROR)).alias("error_type"),
    )


def resolve_text_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Summarisation requests: file content when a file is given, else the inline text, else an input error."""
    return text_sources(spark, root).drop("elems")


MEDIA_HOST = "media.example.org"


def check_rules(spark: SparkSession, root: str) -> DataFrame:
    """Named row rules of the example jobs: steps x strength >= 1, and an exact media host."""
    bound = _bound(spark, root).select("run_id", "family", "model_id", "conform_ok", "elems", "slots")
    b = req_ops.keep_if(bound, F.col("model_id").isNotNull() & F.col("conform_ok"))
    steps = req_ops.slot_value("slots", "params.num_inference_steps", "double")
    strength = req_ops.slot_value("slots", "params.strength", "double")
    s_rule = b.where((F.col("family") == "sketch_to_image") & steps.isNotNull() & strength.isNotNull()).select(
        "run_id", F.lit("steps_strength").alias("rule"), (steps * strength >= 1).alias("passed")
    )
    file_slot = F.get(F.filter("slots", lambda s: s["top"] & (s["declared"] == "file")), 0)
    pos = F.array_position(F.transform("slots", lambda s: s["field"]), file_slot["field"])
    tops = F.filter("slots", lambda s: s["top"])
    idx = F.array_position(F.transform(tops, lambda s: s["field"]), file_slot["field"]) - 1
    url = F.get(F.col("elems"), idx.cast("int"))["file_url"]
    host = F.try_parse_url(F.replace(url, F.lit(" "), F.lit("%20")), F.lit("HOST"))
    m_rule = b.where((F.col("family") == "transcribe") & F.coalesce(F.length(url) > 0, F.lit(False)) & (pos > 0)).select(
        "run_id", F.lit("media_host").alias("rule"), F.coalesce(host == MEDIA_HOST, F.lit(False)).alias("passed")
    )
    return s_rule.unionByName(m_rule)


def apply_prompt_styles(spark: SparkSession, root: str) -> DataFrame:
    """Image requests with their prompt styled by the chosen (or default) prompt style."""
    bound = _bound(spark, root).select("run_id", "family", "conform_ok", "slots")
    b = req_ops.keep_if(bound, F.col("family").isin("text_to_image", "sketch_to_image") & F.col("conform_ok"))
    df = b.select(
        "run_id",
        F.coalesce(req_ops.slot_value("slots", "params.style_name", "string"), F.lit("(No style)")).alias("style_name_req"),
        req_ops.slot_value("slots", "prompt", "string").alias("prompt_req"),
        req_ops.slot_value("slots", "params.negative_prompt", "string").alias("negative_req"),
    )
    styled = style_prompts(df, read_table(spark, root, "prompt_styles"), "style_name_req", "prompt_req", "negative_req")
    return styled.select("run_id", "style_used", F.col("styled_prompt").alias("prompt"), F.col("styled_negative").alias("negative"))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment request texts without links, mentions, escapes and reserved words."""
    kept = decode_inputs(_kept_with_family(spark, root).where(F.col("family") == "sentiment"))
    v0 = F.get(F.col("elems"), 0)["value"]
    s = kept.where(F.schema_of_variant(v0) == "STRING")
    return s.select("run_id", clean_text_column(F.try_variant_get(v0, "$", "string")).alias("text"))


def add_two(first: int, second: int) -> int:
    """The two-integer adder model: refuses negative numbers."""
    if first < 0 or second < 0:
        raise ValueError("I can only sum positive integers")
    return first + second


def adder_results(spark: SparkSession, root: str) -> DataFrame:
    """Adder runs with outcome, status, sum, and the message and traceback of step errors."""
    kept = decode_inputs(_kept_with_family(spark, root).where(F.col("family") == "adder"))
    v = [F.get(F.col("elems"), i)["value"] for i in (0, 1)]
    ints = [F.coalesce(F.schema_of_variant(x) == "BIGINT", F.lit(False)) for x in v]
    valid = F.coalesce(F.col("n_inputs") == 2, F.lit(False)) & ints[0] & ints[1]
    df = kept.select(
        "run_id",
        valid.alias("valid"),
        F.when(valid, F.try_variant_get(v[0], "$", "bigint")).alias("first"),
        F.when(valid, F.try_variant_get(v[1], "$", "bigint")).alias("second"),
    )
    good = try_map_rows(df.where("valid"), add_two, ["first", "second"], [("total", "bigint")], keep=["run_id"])
    good = good.select(
        "run_id",
        F.when(F.col("error_type").isNull(), F.lit("success")).otherwise(F.col("error_type")).alias("outcome"),
        F.lit(200).alias("status"),
        "total",
        "message",
        "traceback",
    )
    bad = df.where(~F.col("valid")).select(
        "run_id", F.lit(INPUT_ERROR).alias("outcome"), F.lit(400).alias("status"),
        F.lit(None).cast("bigint").alias("total"), F.lit(None).cast("string").alias("message"),
        F.lit(None).cast("string").alias("traceback"),
    )
    return good.unionByName(bad)


def score_adder_requests(spark: SparkSession, root: str) -> DataFrame:
    """Adder runs: a sum, an input error or a step error per run, each row isolated from the rest."""
    return adder_results(spark, root).drop("traceback")


# Reference SQL (DuckDB) for dedupe_requests.
KEPT_REQUESTS_SQL = """
SELECT run_id, received_at, target, inputs, async_run, callback_url, CAST(n_copies AS INTEGER) AS n_copies
FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id
              ORDER BY received_at, inputs, async_run, callback_url NULLS FIRST, target) AS rn,
         count(*) OVER (PARTITION BY run_id) AS n_copies
  FROM run_requests
) WHERE rn = 1
"""

# Reference SQL (DuckDB) for route_requests.
ROUTED_TARGETS_SQL = """
WITH pairs AS (SELECT DISTINCT run_id, target FROM run_requests),
al AS (
  SELECT a.alias, min(a.model_id) AS model_id
  FROM aliases a JOIN models m ON a.model_id = m.model_id GROUP BY a.alias
)
SELECT p.run_id, p.target,
       coalesce(m.model_id, al.model_id) AS model_id,
       CASE WHEN m.model_id IS NOT NULL THEN 'model_id' WHEN al.model_id IS NOT NULL THEN 'alias' END AS matched_by,
       CASE WHEN m.model_id IS NULL AND al.model_id IS NULL THEN 'input_error' END AS error_type
FROM pairs p
LEFT JOIN models m ON p.target = m.model_id
LEFT JOIN al ON p.target = al.alias
"""

# Reference SQL (DuckDB) for top_targets_hourly.
HOURLY_TOP_TARGETS_SQL = """
WITH c AS (
  SELECT date_trunc('hour', timezone('UTC', received_at)) AS hour, target, count(DISTINCT run_id) AS n_runs
  FROM run_requests GROUP BY 1, 2
)
SELECT hour, CAST(rank AS INTEGER) AS rank, target, n_runs FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY n_runs DESC, target) AS rank FROM c
) WHERE rank <= 5
"""

# Reference SQL (DuckDB) for resolve_input_files.  Lists holding a non-object element count as not parsable.
FILE_LOCATIONS_SQL = """
WITH kept AS (
  SELECT run_id, inputs FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id
                ORDER BY received_at, inputs, async_run, callback_url NULLS FIRST, target) AS rn
    FROM run_requests) WHERE rn = 1
),
lists AS (
  SELECT run_id, inputs FROM kept
  WHERE coalesce(CASE WHEN json_valid(inputs) THEN json_type(inputs::JSON) = 'ARRAY' END, false)
),
e AS (
  SELECT run_id, g.i AS pos, json_extract(inputs, '$[' || g.i || ']') AS el
  FROM lists, LATERAL (SELECT unnest(range(CAST(json_array_length(inputs::JSON) AS BIGINT))) AS i) g
),
objects AS (
  SELECT * FROM e WHERE run_id NOT IN (SELECT run_id FROM e WHERE json_type(el) <> 'OBJECT')
),
f AS (
  SELECT run_id, pos,
         CASE WHEN json_type(el, '$.file_url') = 'VARCHAR' THEN json_extract_string(el, '$.file_url') END AS url,
         CASE WHEN json_type(el, '$.file_path') = 'VARCHAR' THEN json_extract_string(el, '$.file_path') END AS path,
         CASE WHEN json_type(el, '$.value.remote_id') = 'VARCHAR' THEN json_extract_string(el, '$.value.remote_id') END AS rid
  FROM objects
  WHERE json_type(el, '$.type') = 'VARCHAR' AND json_extract_string(el, '$.type') = 'file'
),
l AS (
  SELECT f.run_id, f.pos,
         CASE WHEN length(f.url) > 0 THEN f.url WHEN s.path IS NOT NULL THEN s.path WHEN length(f.path) > 0 THEN f.path END AS location,
         CASE WHEN length(f.url) > 0 THEN 'url' WHEN s.path IS NOT NULL THEN 'remote' WHEN length(f.path) > 0 THEN 'path' END AS source
  FROM f LEFT JOIN stored_files s ON s.file_id = f.rid
)
SELECT run_id, CAST(pos AS INTEGER) AS pos, location, source,
       CASE WHEN location IS NOT NULL THEN string_split(location, '/')[-1] END AS name,
       location IS NULL AS is_error
FROM l
"""

# Reference SQL (DuckDB) for resolve_text_inputs.  Lists holding a non-object element count as not parsable.
TEXT_SOURCES_SQL = """
WITH kept AS (
  SELECT run_id, target, inputs FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id
                ORDER BY received_at, inputs, async_run, callback_url NULLS FIRST, target) AS rn
    FROM run_requests) WHERE rn = 1
),
al AS (SELECT a.alias, min(a.model_id) AS model_id FROM aliases a JOIN models m ON a.model_id = m.model_id GROUP BY a.alias),
fam AS (
  SELECT k.run_id, k.inputs, m2.family
  FROM kept k LEFT JOIN models m ON k.target = m.model_id LEFT JOIN al ON k.target = al.alias
  LEFT JOIN models m2 ON m2.model_id = coalesce(m.model_id, al.model_id)
),
s AS (
  SELECT run_id, inputs,
         coalesce(CASE WHEN json_valid(inputs) THEN json_type(inputs::JSON) = 'ARRAY'
                                               AND json_array_length(inputs::JSON) = 2 END, false) AS two
  FROM fam WHERE family = 'summarise'
),
t AS (
  SELECT run_id,
         json_type(inputs, '$[0]') = 'OBJECT' AND json_type(inputs, '$[1]') = 'OBJECT' AS objects,
         json_type(inputs, '$[1].type') = 'VARCHAR' AND json_extract_string(inputs, '$[1].type') = 'file' AS second_file,
         CASE WHEN json_type(inputs, '$[0].value') = 'VARCHAR' THEN json_extract_string(inputs, '$[0].value') END AS inline
  FROM s WHERE two
),
r AS (
  SELECT run_id, CASE WHEN NOT objects THEN NULL WHEN second_file THEN 'file'
                      WHEN length(inline) >= 1 THEN 'inline' END AS source, inline
  FROM t
)
SELECT run_id, source, CASE WHEN source = 'inline' THEN inline END AS text,
       CASE WHEN source IS NULL THEN 'input_error' END AS error_type
FROM r
"""


# The request log's columns, declared so that JSON-lines input is never schema-inferred.
REQUEST_SCHEMA = (
    "run_id string, received_at timestamp, target string, inputs string, async_run boolean, callback_url string"
)


def read_request_log(spark: SparkSession, path: str) -> DataFrame:
    """A request log from Parquet, or from JSON lines read with the declared request schema."""
    if path.rstrip("/").endswith((".json", ".jsonl", ".ndjson")):
        return spark.read.schema(REQUEST_SCHEMA).json(path)
    return spark.read.parquet(path)


def score_request_log(spark: SparkSession, requests_path: str, catalogue_root: str, out_root: str) -> DataFrame:
    """The batch scoring job end to end: score every run once and write its outputs.

    Reads the request log (retries collapsed to the kept copy) and the model
    and alias catalogues below ``catalogue_root``; writes below ``out_root``:

    * ``scored``: one row per run with model, input count, outcome, status
      and reason (written once; everything below is read back from it);
    * ``results``: one JSON line per run, ``{"run_id", "outputs", "error"}``,
      where a valid run's outputs are its checked inputs and an input
      error has null outputs and the failing check as its message;
    * ``rejected``: the runs refused as input errors, with their reason and
      inputs, for inspection;
    * ``outcomes``: run counts per outcome and status, which is returned.
    """
    import os

    models, aliases = _catalogue(spark, catalogue_root)
    bound = bind_requests(read_request_log(spark, requests_path), models, aliases)
    scored = req_ops.score_outcomes(bound).join(bound.select("run_id", "target", "inputs"), "run_id")
    scored_path = os.path.join(out_root, "scored")
    scored.write.mode("overwrite").parquet(scored_path)
    table = spark.read.parquet(scored_path)
    ok = F.col("outcome") == "success"
    error = F.to_json(F.struct(F.lit(INPUT_ERROR).alias("type"), F.col("reason").alias("message"),
                               F.lit(None).cast("string").alias("traceback")), {"ignoreNullFields": "false"})
    line = F.concat(
        F.lit('{"run_id":'), F.to_json(F.array("run_id")).substr(F.lit(2), F.length(F.to_json(F.array("run_id"))) - 2),
        F.lit(',"outputs":'), F.when(ok, F.col("inputs")).otherwise(F.lit("null")),
        F.lit(',"error":'), F.when(ok, F.lit("null")).otherwise(error), F.lit("}"),
    )
    table.select(line.alias("value")).write.mode("overwrite").text(os.path.join(out_root, "results"))
    table.where(~ok).select("run_id", "target", "reason", "inputs").write.mode("overwrite").parquet(
        os.path.join(out_root, "rejected"))
    counts = table.groupBy("outcome", "status").agg(F.count(F.lit(1)).alias("n_runs"))
    counts.write.mode("overwrite").parquet(os.path.join(out_root, "outcomes"))
    return spark.read.parquet(os.path.join(out_root, "outcomes"))


def dedupe_request_table(spark: SparkSession, requests_path: str, out_root: str) -> DataFrame:
    """Write the request log with client retries collapsed (one kept copy per run, with its copy count)
    below ``out_root`` and return the written table."""
    import os

    path = os.path.join(out_root, "requests")
    dedupe(read_request_log(spark, requests_path)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
