"""Session helpers shared by all jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Catalogue tables (models, aliases, prompt styles, ...) are broadcast only when
# a count proves they hold at most this many rows; otherwise joins shuffle.
BROADCAST_ROW_LIMIT = 200_000


def build_session(app_name: str = "rowscore", master: str | None = None, **conf: str) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE with skew handling."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streams remember every run they have decided, which belongs on disk and not in the heap.
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Lineage cuts are written below spark.checkpoint.dir; drop them once unreferenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, sinks and lineage cuts go below it so that every
    executor sees them.  The setting must be made by whoever owns the cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder below the checkpoint root for one job's state or output."""
    return os.path.join(checkpoint_root(spark), *parts)


def catalogue_fits(*tables: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when the catalogue tables together hold at most ``max_rows`` rows.

    Lookups derived from them (one row per model, alias or style at most)
    are then safe to broadcast.  Counting a Parquet table reads only its
    footers.
    """
    total = 0
    for t in tables:
        total += t.limit(max_rows + 1).count()
        if total > max_rows:
            return False
    return True


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """Mark ``df`` for broadcast when its size bound was proven, else leave the join to shuffle."""
    return F.broadcast(df) if small else df


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a lookup table for broadcast only after counting it.

    Beyond ``max_rows`` the table is returned unchanged and the join shuffles
    (AQE still splits skewed partitions).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back, so later branches reuse it.

    Used before a frame feeds both sides of a join (for example distinct
    file locations and the rows naming them), where recomputing its
    upstream would scan and validate the source twice.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)
