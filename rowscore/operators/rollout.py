"""What would happen to an alias's requests if it pointed to another model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowscore.operators.validation import bind_requests
from rowscore.session import broadcast_if_small
from rowscore.sources.requests import dedupe_requests


def check_alias_rollout(requests: DataFrame, models: DataFrame, aliases: DataFrame, planned: DataFrame) -> DataFrame:
    """Per alias that ``planned`` moves to another model: how many of its past runs are valid before and after.

    Each run sent to a moved alias is checked twice in one pass: as it was
    sent, and as if sent to the new model.  ``n_broken`` runs are valid only
    before, ``n_fixed`` only after.  Aliases without requests get zeros.
    """
    old = aliases.groupBy("alias").agg(F.min("model_id").alias("old_model_id"))
    moved = old.join(planned.select("alias", F.col("model_id").alias("new_model_id")), "alias").where("old_model_id != new_model_id")
    sent = dedupe_requests(requests).join(broadcast_if_small(moved.select("alias", "new_model_id")), F.col("target") == F.col("alias"))
    targets = F.explode(F.array(F.struct(F.lit(False).alias("after"), F.col("target").alias("to")), F.struct(F.lit(True).alias("after"), F.col("new_model_id").alias("to"))))
    twice = sent.select("run_id", "alias", "inputs", targets.alias("t")).select("run_id", "alias", "inputs", "t.after", F.col("t.to").alias("target"))
    checked = bind_requests(twice, models, aliases, dedupe=False).select("run_id", "alias", "after", F.col("reason").isNull().alias("valid"))
    # Runs first, so that a busy alias is added up from many small groups.
    runs = checked.groupBy("alias", "run_id").agg(
        F.max(~F.col("after") & F.col("valid")).alias("before"), F.max(F.col("after") & F.col("valid")).alias("after"))
    counts = runs.groupBy("alias").agg(
        F.count("*").alias("n_runs"), F.count_if("before").alias("n_valid_before"), F.count_if("after").alias("n_valid_after"),
        F.count_if(F.col("before") & ~F.col("after")).alias("n_broken"), F.count_if(F.col("after") & ~F.col("before")).alias("n_fixed"))
    numbers = counts.columns[1:]
    return moved.join(counts, "alias", "left").select("alias", "old_model_id", "new_model_id", *[F.coalesce(n, F.lit(0)).alias(n) for n in numbers])
