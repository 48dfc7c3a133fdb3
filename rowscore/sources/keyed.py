"""Tables split by key into parts, of which an update rewrites only those that it changes.

``<root>/rows`` holds one folder per update and ``<root>/commits`` says which
folder has the current rows of each part.  An update counts once its commit is
written, so a job that stops earlier leaves the table as it was.  One job
writes at a time; folders that no commit names any more may be removed by the
table's owner.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "n long, part int, parts int, version string"


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table, or no rows if nothing was written there yet; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _current(spark: SparkSession, root: str) -> list:
    """For every part its latest commit: at most as many rows as there are parts."""
    commits = read_if_present(spark, f"{root}/commits", COMMITS)
    return commits.groupBy("part").agg(F.max(F.struct("n", "parts", "version")).alias("c")).select("part", "c.*").collect()


def read_keyed(spark: SparkSession, root: str, schema: str, parts: list[int] | None = None) -> DataFrame:
    """The current rows of a keyed table, or of some of its parts."""
    folders = [f"{root}/rows/{c.version}/part={c.part}" for c in _current(spark, root) if parts is None or c.part in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def upsert(changes: DataFrame, root: str, schema: str, key: str, fresh: Callable[[DataFrame, DataFrame], DataFrame],
           merge: Callable[[DataFrame, DataFrame], DataFrame], parts: int = 64) -> int:
    """Merge ``changes`` into the keyed table at ``root``; returns how many parts were rewritten.

    ``fresh(old, changes)`` keeps the changes that the table lacks, and
    ``merge(old, changes)`` gives the new rows of the parts they fall in.
    ``parts`` counts when the table is created.
    """
    spark, known = changes.sparkSession, _current(changes.sparkSession, root)
    parts = known[0].parts if known else parts

    def part_of(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")

    def touched(rows: DataFrame) -> list[int]:
        return [r.part for r in rows.select(part_of(F.col(key)).alias("part")).distinct().collect()]

    changes = fresh(read_keyed(spark, root, schema, touched(changes)), changes)
    changed = touched(changes)
    if not changed:
        return 0
    version = uuid.uuid4().hex
    merged = merge(read_keyed(spark, root, schema, changed), changes).withColumn("part", part_of(F.col(key)))
    merged.repartition("part").write.partitionBy("part").parquet(f"{root}/rows/{version}")
    n = max((c.n for c in known), default=0) + 1
    spark.createDataFrame([(n, p, parts, version) for p in changed], COMMITS).coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return len(changed)
