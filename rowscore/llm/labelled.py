"""Bounded samples of labelled documents for training small models."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, usable: Column | None = None) -> pa.Table:
    """Up to ``per_class`` labelled documents of each class with all their columns and the label.

    The choice depends on the ids alone.  Labels that are null or conflict for
    one id take no part.  Only the chosen ids, a bounded number, are
    broadcast to the scan of the documents.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if usable is not None:
        known = known.where(usable)
    known = known.groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other").select("doc_id", "label")
    order = F.xxhash64("doc_id")
    chosen = known.where("label = 0").orderBy(order, "doc_id").limit(per_class).union(known.where("label = 1").orderBy(order, "doc_id").limit(per_class))
    names = [c for c in docs.columns if c != "label"]
    found = docs.select(*[F.col(f"`{c}`") for c in names]).join(F.broadcast(chosen), "doc_id")
    return found.toArrow().sort_by([("doc_id", "ascending")])
