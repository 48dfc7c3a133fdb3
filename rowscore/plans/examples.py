"""Scoring jobs that apply models and user functions to the shared tables.

The models here are small deterministic functions: they exercise batching,
ordering, load-once caching and error isolation, not model quality.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowscore.errors import INPUT_ERROR, STEP_ERROR
from rowscore.functions.json import json_integer
from rowscore.functions.sentences import central_reply, central_sentence
from rowscore.operators import steps
from rowscore.operators.models import answer_all
from rowscore.operators.ranking import rank_labels as rank
from rowscore.operators.requests import keep_if, slot_value
from rowscore.operators.text import dialog_prompts
from rowscore.sources.requests import encode_requests as encode
from rowscore.sources.results import write_result_lines
from rowscore.sources.tables import read_table


def score_event_props(spark: SparkSession, root: str) -> DataFrame:
    """Minimal scoring slice over events: validate k <= 89, a step failing for k < 10, then aggregate.

    k is the JSON integer at key "k" of ``props``.  Outcomes are ``ok``,
    ``input_error`` (k missing or above 89) and a step error (k below 10);
    ``total`` sums (k - 10)^2 over ``ok`` rows.
    """
    ev = read_table(spark, root, "events").select("event_type", json_integer(F.col("props"), "k").alias("k"))
    outcome = (
        F.when(F.col("k").isNull() | (F.col("k") > 89), F.lit(INPUT_ERROR))
        .when(F.col("k") < 10, F.lit(STEP_ERROR))
        .otherwise(F.lit("ok"))
    )
    sq = (F.col("k") - 10) * (F.col("k") - 10)
    return ev.withColumn("outcome", outcome).groupBy("event_type", "outcome").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("outcome") == "ok", sq)).cast("bigint").alias("total"),
    )


def upper_and_double(event_type, value):
    """A two-output user function: the upper-cased type and the doubled value."""
    return (None if event_type is None else event_type.upper(), None if value is None else value * 2)


def map_rows(spark: SparkSession, root: str) -> DataFrame:
    """A typed two-output user function applied to every event."""
    ev = read_table(spark, root, "events").select("event_id", "event_type", "value")
    out = steps.map_rows(ev, upper_and_double, ["event_type", "value"], [("upper", "string"), ("doubled", "double")], keep=["event_id"])
    return out.select("event_id", "upper", "doubled", "error_type")


def apply_steps(spark: SparkSession, root: str) -> DataFrame:
    """Two chained steps per event: sum = value + k, then square = sum * sum; outputs square, sum."""
    ev = read_table(spark, root, "events").select("event_id", F.col("value").alias("a"), json_integer(F.col("props"), "k").alias("b"))
    chain = [
        ("sum", lambda d: F.col("a") + F.col("b").cast("double")),
        ("square", lambda d: F.col("sum") * F.col("sum")),
    ]
    return steps.apply_steps(ev, chain, ["square", "sum"], keep=["event_id"])


def squared_distance_from_ten(k):
    """A step that fails on missing or small k, else returns (k - 10)^2."""
    if k is None:
        raise ValueError("k missing")
    if k < 10:
        raise ValueError("k too small")
    return (k - 10) ** 2


def try_map_rows_results(spark: SparkSession, root: str) -> DataFrame:
    """Per event: the step's result or its error with message and traceback."""
    ev = read_table(spark, root, "events").select("event_id", json_integer(F.col("props"), "k").alias("k"))
    return steps.try_map_rows(ev, squared_distance_from_ten, ["k"], [("result", "bigint")], keep=["event_id"])


def try_map_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fault-isolated user function over events: a raising row gets null and its error."""
    return try_map_rows_results(spark, root).select("event_id", "result", "error_type", "message")


def load_harmonic_model():
    """A linear model with weights 1 / (j + 1) and bias 0."""
    return lambda n: 1.0 / (np.arange(n) + 1.0)


def predict_harmonic(weights, frame: pd.DataFrame) -> pd.DataFrame:
    scores, dims = [], []
    for emb in frame["embedding"]:
        if emb is None:
            scores.append(None)
            dims.append(None)
            continue
        x = np.asarray(emb, dtype=np.float64)
        scores.append(float(np.dot(weights(len(x)), x)) if len(x) else 0.0)
        dims.append(len(x))
    return pd.DataFrame({"dims": dims, "score": scores})


def score_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding scored by a model loaded once per worker; load failures become startup errors."""
    emb = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    out = steps.score(emb, "harmonic", load_harmonic_model, predict_harmonic, ["embedding"],
                      [("dims", "int"), ("score", "double")], keep=["vec_id"])
    return out.select(
        "vec_id",
        "dims",
        "score",
        F.when(F.col("score").isNotNull(), (F.col("score") > 0).cast("int")).alias("predicted"),
        "error_type",
    )


SENTIMENT_LABELS = ["negative", "neutral", "positive"]


def rank_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels ranked by softmax probability of each embedding's first three values as logits."""
    emb = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return rank(emb, F.col("embedding"), SENTIMENT_LABELS, "vec_id")


def score_onnx_model(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding scored by every exported model: label probabilities and energy, or an input error."""
    models = {r.model_file: bytes(r.content) for r in read_table(spark, root, "exported_models").collect()}
    emb = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return steps.score_onnx(emb, models, {"features": "embedding"}, ["probabilities", "energy"], keep=["vec_id"])


def encode_requests(spark: SparkSession, root: str) -> DataFrame:
    """Events encoded as tagged request input lists."""
    ev = read_table(spark, root, "events")
    cols = [("user_id", "integer"), ("event_type", "string"), ("value", "fp"), ("props", "dictionary")]
    return encode(ev, cols, keep=["event_id"])


def write_results(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings formatted as successful JSON result lines (label, embedding)."""
    emb = read_table(spark, root, "embeddings")
    return write_result_lines(emb, [("label", "integer"), ("embedding", "array")], key="vec_id")


# Reference SQL (DuckDB) for score_event_props.
EVENT_PROPS_SCORES_SQL = f"""
WITH r AS (
  SELECT event_type,
         CASE WHEN json_valid(props) AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) END AS k
  FROM events
), o AS (
  SELECT *, CASE WHEN k IS NULL OR k > 89 THEN 'input_error'
                 WHEN k < 10 THEN '{STEP_ERROR}' ELSE 'ok' END AS outcome
  FROM r
)
SELECT event_type, outcome, count(*) AS n,
       CAST(sum(CASE WHEN outcome = 'ok' THEN (k - 10) * (k - 10) END) AS BIGINT) AS total
FROM o GROUP BY event_type, outcome
"""

# Reference SQL (DuckDB) for apply_steps.
CHAINED_STEPS_SQL = """
WITH e AS (
  SELECT event_id, value AS a,
         CASE WHEN json_valid(props) AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) END AS b
  FROM events
)
SELECT event_id, (a + b) * (a + b) AS square, a + b AS sum FROM e
"""

# Reference SQL (DuckDB) for try_map_rows.
ISOLATED_STEP_SQL = f"""
WITH e AS (
  SELECT event_id,
         CASE WHEN json_valid(props) AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) END AS k
  FROM events
)
SELECT event_id,
       CASE WHEN k >= 10 THEN (k - 10) * (k - 10) END AS result,
       CASE WHEN k IS NULL OR k < 10 THEN '{STEP_ERROR}' END AS error_type,
       CASE WHEN k IS NULL THEN 'ValueError(''k missing'')'
            WHEN k < 10 THEN 'ValueError(''k too small'')' END AS message
FROM e
"""

# Reference SQL (DuckDB) for score_embeddings.
HARMONIC_SCORES_SQL = """
WITH s AS (
  SELECT vec_id, len(embedding) AS dims,
         CASE WHEN embedding IS NULL THEN NULL
              ELSE coalesce(list_sum(list_transform(embedding, lambda x, i: x::DOUBLE / i)), 0.0) END AS score
  FROM embeddings
)
SELECT vec_id, dims, score, CASE WHEN score IS NULL THEN NULL WHEN score > 0 THEN 1 ELSE 0 END AS predicted,
       NULL::VARCHAR AS error_type
FROM s
"""

# Reference SQL (DuckDB) for rank_labels.
RANKED_LABELS_SQL = """
WITH x AS (
  SELECT vec_id, embedding[1]::DOUBLE AS x0, embedding[2]::DOUBLE AS x1, embedding[3]::DOUBLE AS x2
  FROM embeddings
  WHERE len(embedding) >= 3 AND embedding[1] IS NOT NULL AND embedding[2] IS NOT NULL AND embedding[3] IS NOT NULL
), e AS (
  SELECT vec_id, exp(x0 - greatest(x0, x1, x2)) AS e0, exp(x1 - greatest(x0, x1, x2)) AS e1,
         exp(x2 - greatest(x0, x1, x2)) AS e2 FROM x
), p AS (
  SELECT vec_id, 0 AS idx, 'negative' AS label, e0 / (e0 + e1 + e2) AS p FROM e
  UNION ALL SELECT vec_id, 1, 'neutral', e1 / (e0 + e1 + e2) FROM e
  UNION ALL SELECT vec_id, 2, 'positive', e2 / (e0 + e1 + e2) FROM e
)
SELECT vec_id, CAST(row_number() OVER (PARTITION BY vec_id ORDER BY p DESC, idx DESC) - 1 AS INTEGER) AS rank,
       label, round_even(p, 4) AS score
FROM p
"""

# Reference SQL (DuckDB) for map_rows.
UPPER_AND_DOUBLE_SQL = """
SELECT event_id, upper(event_type) AS upper, value * 2 AS doubled, NULL::VARCHAR AS error_type FROM events
"""


def load_length_classifier():
    """A stand-in sentiment classifier: logits from exclamation marks, question marks and length."""

    def logits(texts: pd.Series) -> list:
        out = []
        for t in texts:
            if t is None:
                out.append(None)
                continue
            out.append([float(t.count("?")), 1.0 + len(t.split()) / 50.0, float(t.count("!"))])
        return out

    return logits


def predict_logits(model, frame: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"logits": model(frame["text"])})


def sentiment_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment job: clean each request text, score it with a classifier loaded once per worker,
    and rank the labels by softmax probability."""
    from rowscore.plans.requests import clean_text

    cleaned = clean_text(spark, root)
    scored = steps.score(cleaned, "length-classifier", load_length_classifier, predict_logits, ["text"],
                         [("logits", "array<double>")], keep=["run_id"])
    return rank(scored, F.col("logits"), SENTIMENT_LABELS, "run_id")


def load_echo_generator():
    """A stand-in generator: repeats what the last turn says that is central to the whole conversation."""
    return central_reply


def generate_replies(model, prompts: list, conf: dict) -> list:
    return [None if segs is None else model(segs) for segs in prompts]


def chat_completion(spark: SparkSession, root: str) -> DataFrame:
    """Chat job: assemble each conversation, render its instruction prompt, generate the reply."""
    from rowscore.operators import text as text_ops
    from rowscore.operators.models import generate_text

    dialogs = text_ops.assemble_dialogs(read_table(spark, root, "conversations"))
    prompts = text_ops.render_chat_prompts(dialogs).select("conv_id", "segments", F.col("error_type").alias("prompt_error"))
    out = generate_text(prompts, "echo-generator", load_echo_generator, generate_replies, "segments", [],
                        ["conv_id", "prompt_error"])
    return out.select("conv_id", F.col("text").alias("reply"), F.coalesce("prompt_error", "error_type").alias("error_type"))


def answer_batch(model, prompts: list, conf: dict) -> list:
    limit = conf["max_new_tokens"]
    return [" ".join(model(segments).split()[: None if limit is None else int(limit)]) for segments in prompts]


def chat_prompts(bound: DataFrame) -> DataFrame:
    """Each checked chat request with the prompts of its dialogs: run_id, prompts, max_new_tokens and input_error.

    A request that fails its checks, or any of whose dialogs can't be
    answered, has null prompts and is an input error.
    """
    chats = keep_if(bound.select("run_id", "family", "reason", "slots"), F.col("family") == "chat").select(
        "run_id", "reason", slot_value("slots", "dialogs", "array<variant>").alias("dialogs"),
        slot_value("slots", "params.default_system_prompt", "string").alias("system"),
        slot_value("slots", "params.max_new_tokens", "int").alias("max_new_tokens"),
    )
    chats = chats.select("run_id", "max_new_tokens", F.when(F.col("reason").isNull(), dialog_prompts(F.col("dialogs"), F.col("system"))).alias("prompts"))
    return chats.withColumn("input_error", F.when(F.col("prompts").isNull(), F.lit(INPUT_ERROR)))


def answer_chat_requests(spark: SparkSession, root: str) -> DataFrame:
    """Chat serving job: one reply per dialog of each chat request, in order, under the request's own settings.

    A request with any dialog that can't be answered is refused as a whole.
    """
    from rowscore.plans.requests import _bound

    out = answer_all(chat_prompts(_bound(spark, root)), "echo-generator", load_echo_generator, answer_batch, "prompts",
                     ["max_new_tokens"], ["run_id", "input_error"])
    return out.select("run_id", "replies", F.coalesce("input_error", "error_type").alias("error_type"))


def write_chat_answers(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Answer all chat requests and write one JSON result line per run to ``out_path``; returns the written lines."""
    write_result_lines(answer_chat_requests(spark, root), [("replies", "array")], "run_id", "error_type").write.parquet(out_path)
    return spark.read.parquet(out_path)


def load_central_completer():
    """A stand-in completion model: continues a prompt with its central sentence, up to ``max_new_tokens`` words.

    Low temperatures repeat it in order, high ones reverse it; ``top_p``
    is accepted but not used.
    """

    def complete(prompt: str, max_new_tokens: int, temperature: float) -> str:
        words = central_sentence(prompt).split()[:max_new_tokens]
        return " ".join(reversed(words) if temperature > 1.0 else words)

    return complete


def complete_batch(model, prompts: list, conf: dict) -> list:
    return [model(p, int(conf["max_new_tokens"]), float(conf["temperature"])) for p in prompts]


def complete_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Completion job: every valid completion request continued by a model loaded once per worker,
    with its own validated settings (defaults applied); requests with equal settings are generated
    together."""
    from rowscore.operators.models import generate_text
    from rowscore.plans.requests import _bound

    bound = _bound(spark, root).select("run_id", "family", "reason", "slots")
    ok = keep_if(bound, (F.col("family") == "completion") & F.col("reason").isNull())
    reqs = ok.select(
        "run_id",
        slot_value("slots", "prompt", "string").alias("prompt"),
        slot_value("slots", "params.max_new_tokens", "int").alias("max_new_tokens"),
        slot_value("slots", "params.temperature", "double").alias("temperature"),
        slot_value("slots", "params.top_p", "double").alias("top_p"),
    )
    out = generate_text(reqs, "central-completer", load_central_completer, complete_batch, "prompt",
                        ["max_new_tokens", "temperature", "top_p"], ["run_id", "max_new_tokens", "temperature", "top_p"])
    return out.select("run_id", "max_new_tokens", "temperature", "top_p", "text", "error_type", "message")


def load_central_summariser():
    """A stand-in summariser: the central sentence of the whole text."""
    return central_sentence


def summarise_batch(model, frame: pd.DataFrame, conf: dict) -> list:
    """Inline text, or the file's bytes read as UTF-8 (a file that is not UTF-8 text fails its row)."""
    out = []
    for text, content in zip(frame["text"], frame["content"]):
        if text is None:
            text = bytes(content).decode("utf-8")
        out.append(model(text))
    return out


def summarise_text(spark: SparkSession, root: str, store: str, mirrors: dict[str, str] | None = None,
                   http: bool = True) -> DataFrame:
    """Summarisation job: the file's text when a file is given (fetched from ``store``, once per
    distinct location), else the inline text, summarised by a model loaded once per worker.

    Requests with neither, or whose file cannot be read, are input errors.
    """
    from rowscore.operators.models import score_rows
    from rowscore.plans.requests import text_sources
    from rowscore.session import cut_lineage
    from rowscore.sources.files import fetch_files, first_file_location

    req = text_sources(spark, root).withColumnRenamed("error_type", "input_error")
    req = req.withColumn("elems", F.when(F.col("source") == "file", F.col("elems")))
    located = cut_lineage(first_file_location(req, read_table(spark, root, "stored_files")).drop("elems"))
    got = fetch_files(located, "location", store, mirrors, http)
    file_error = F.when((F.col("source") == "file") & F.col("content").isNull(), F.lit(INPUT_ERROR))
    got = got.withColumn("input_error", F.coalesce("input_error", file_error))
    out = score_rows(got, "central-sentence", load_central_summariser, summarise_batch, ["text", "content"],
                     [("summary", "string")], keep=["run_id", "source", "location", "input_error", "fetch_error"],
                     skip="input_error")
    no_location = F.when((F.col("source") == "file") & F.col("location").isNull(), F.lit("file input has no location"))
    message = F.when(F.col("input_error").isNotNull(), F.coalesce("fetch_error", no_location)).otherwise(F.col("message"))
    return out.select("run_id", "source", "location", "summary", F.coalesce("input_error", "error_type").alias("error_type"),
                      message.alias("message"))
