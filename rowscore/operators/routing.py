"""Resolve request targets (model ids or aliases) to deployed models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowscore.session import broadcast_if, catalogue_fits


def target_lookup(models: DataFrame, aliases: DataFrame, small: bool = True) -> DataFrame:
    """One row per target text: the model it runs on and how it matched.

    A model id wins over an alias of the same text; an alias whose model does
    not exist resolves to nothing.  The result is catalogue-sized.
    """
    ids = models.select(
        F.col("model_id").alias("target_key"),
        F.col("model_id"),
        F.lit("model_id").alias("matched_by"),
        F.lit(0).alias("prio"),
    )
    known = models.select("model_id")
    via_alias = aliases.select(F.col("alias").alias("target_key"), "model_id").join(
        broadcast_if(known, small), "model_id", "left_semi"
    )
    via_alias = via_alias.select("target_key", "model_id", F.lit("alias").alias("matched_by"), F.lit(1).alias("prio"))
    both = ids.unionByName(via_alias).where(F.col("target_key").isNotNull())
    best = both.groupBy("target_key").agg(F.min(F.struct("prio", "model_id", "matched_by")).alias("b"))
    return best.select("target_key", F.col("b.model_id").alias("model_id"), F.col("b.matched_by").alias("matched_by"))


def resolve_targets(requests: DataFrame, models: DataFrame, aliases: DataFrame, target: str = "target",
                    small: bool | None = None) -> DataFrame:
    """Add ``model_id`` and ``matched_by`` to each request; unknown targets get nulls.

    Matching is exact (case and white space count).  The lookup is
    catalogue-sized and broadcast after a size check, so the large request
    table is never shuffled for it, and the hot alias that draws a tenth of
    all traffic costs nothing extra.
    """
    if small is None:
        small = catalogue_fits(models, aliases)
    lookup = broadcast_if(target_lookup(models, aliases, small), small)
    return requests.join(lookup, requests[target] == lookup["target_key"], "left").drop("target_key")


def route_requests(requests: DataFrame, models: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each distinct (run_id, target) with the model it resolves to or an input error."""
    pairs = requests.select("run_id", "target").distinct()
    routed = resolve_targets(pairs, models, aliases)
    return routed.select(
        "run_id",
        "target",
        "model_id",
        "matched_by",
        F.when(F.col("model_id").isNull(), F.lit("input_error")).alias("error_type"),
    )
