"""Tables and files below the folder that all executors share (``spark.checkpoint.dir``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowscore.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path for one run's files; whoever owns the shared folder clears it."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


# Rows of an Arrow batch while a table is stored: documents are long, and a
# batch is held by Spark and by Python at once.
BATCH_ROWS = 1000
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
_FREE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then neither recompute it nor depend on the executors that
    made it.  ``free_shuffles`` deletes the step's shuffle files at once, for
    jobs of many steps whose shuffles would otherwise add up on disk.
    """
    spark = df.sparkSession
    path, before, free = new_folder(spark, name), spark.conf.get(_BATCH), spark.conf.get(_FREE)
    spark.conf.set(_BATCH, str(BATCH_ROWS))
    spark.conf.set(_FREE, str(free_shuffles or free == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH, before)
        spark.conf.set(_FREE, free)
    return spark.read.schema(df.schema).parquet(path)


def join_counted(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join of a stored table with one row per key, whose ``n`` says how many of ``rows`` have the key.

    Fewer than 1000 keys can each have over a thousandth of all rows.  They
    are broadcast, so that no task gets all rows of a frequent key; the other
    keys are joined by a shuffle.
    """
    frequent = F.broadcast(lookup.where(F.col("n") > rows.count() / 1000))
    rest = rows.join(frequent.select(key), key, "left_anti").join(lookup, key)
    return rows.join(frequent, key).unionByName(rest)


def open_store(uri: str):
    """The ``pyarrow`` file system of a path or URI, and the path within it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri) if ":/" in uri else (fs.LocalFileSystem(), uri)


def write_file(uri: str, *parts: bytes) -> int:
    """Write a file under a temporary name, then rename it, so that no reader sees half of it."""
    store, path = open_store(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    partial = f"{path}.{uuid.uuid4().hex}.partial"
    with store.open_output_stream(partial, compression=None) as out:
        for part in parts:
            out.write(part)
    store.move(partial, path)
    return sum(map(len, parts))
