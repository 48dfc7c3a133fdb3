"""Ordering jobs: global positions, pages of a listing, ranked labels."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowscore.session import cut_lineage


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 0-based position of each row in a total order, without a single-partition window.

    Rows are range-partitioned and sorted on ``order``; each partition numbers
    its rows in an Arrow pass (written once below ``spark.checkpoint.dir``),
    and a prefix sum of the per-partition counts (one number per partition,
    the only thing that reaches the driver) shifts them to global positions.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_df = sorted_df.withColumn("_pid", F.spark_partition_id())
    schema = T.StructType(sorted_df.schema.fields + [T.StructField("_local", T.LongType())])

    def number(batches):
        seen = 0
        for b in batches:
            n = b.num_rows
            local = pa.array(range(seen, seen + n), type=pa.int64())
            seen += n
            yield pa.RecordBatch.from_arrays(b.columns + [local], schema=pa.schema(list(b.schema) + [pa.field("_local", pa.int64())]))

    # Written once below the checkpoint folder: both the counts and the final rows read it, and nothing
    # the size of the data is held in executor memory.
    numbered = cut_lineage(sorted_df.mapInArrow(number, schema))
    counts = sorted(numbered.groupBy("_pid").count().collect())
    offsets, total = [], 0
    for pid, n in counts:
        offsets.append((pid, total))
        total += n
    spark = df.sparkSession
    off = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset bigint")
    out = numbered.join(F.broadcast(off), "_pid").withColumn(name, F.col("_offset") + F.col("_local"))
    return out.drop("_pid", "_local", "_offset")


# Pages ending at most this deep are cut with a bounded top-k; deeper ones use global positions.
TOP_K_DEPTH = 100_000


def paginate(df: DataFrame, order: list[str], skip: int = 0, limit: int = 1000) -> DataFrame:
    """One page of a listing: rows ``skip`` to ``skip + limit - 1`` with total, page and pages.

    A shallow page is found with a bounded top-k (``skip + limit`` rows per
    task).  A deep page would make every task keep that many rows and merge
    them in one place, so it numbers all rows with ``with_global_position``
    (range partitions and per-partition counts) and keeps the page's range.
    Nothing sorts everything into one partition.
    """
    if skip < 0 or not 1 <= limit <= 10_000:
        raise ValueError("skip must be >= 0 and limit between 1 and 10,000")
    total = df.count()
    meta = [
        F.lit(total).cast("bigint").alias("total"),
        F.lit(skip // limit + 1).cast("int").alias("page"),
        F.lit(max(1, math.ceil(total / limit))).cast("int").alias("pages"),
    ]
    if skip + limit > TOP_K_DEPTH:
        numbered = with_global_position(df, [F.col(c) for c in order], "_position")
        page = numbered.where((F.col("_position") >= skip) & (F.col("_position") < skip + limit))
        return page.select(F.col("_position").cast("bigint").alias("position"), *df.columns, *meta)
    page = df.orderBy(*order).offset(skip).limit(limit)
    from pyspark.sql import Window

    w = Window.orderBy(*order)
    return page.select(
        (F.lit(skip) + F.row_number().over(w) - 1).cast("bigint").alias("position"),
        *df.columns,
        *meta,
    )


def rank_labels(df: DataFrame, logits: Column, labels: list[str], key: str) -> DataFrame:
    """Softmax of each row's logits, labels ranked by falling probability (ties: higher index first).

    Scores are rounded to four places, half to even.  Pure array
    expressions: no shuffle, no Python.
    """
    n = len(labels)
    lab = F.array(*[F.lit(x) for x in labels])
    x = F.slice(logits, 1, n)
    usable = (F.size(logits) >= n) & F.forall(x, lambda v: v.isNotNull())
    mx = F.array_max(x)
    ex = F.transform(x, lambda v: F.exp(v.cast("double") - mx))
    total = F.aggregate(ex, F.lit(0.0), lambda acc, v: acc + v)
    items = F.transform(ex, lambda e, i: F.struct((e / total).alias("p"), i.alias("idx"), F.get(lab, i).alias("label")))
    ranked = F.reverse(F.array_sort(items))
    rows = df.where(F.coalesce(usable, F.lit(False))).select(key, F.posexplode(ranked).alias("rank", "r"))
    return rows.select(
        key,
        F.col("rank").cast("int").alias("rank"),
        F.col("r.label").alias("label"),
        F.bround(F.col("r.p"), 4).alias("score"),
    )
