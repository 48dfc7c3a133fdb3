"""Exact nearest vectors by inner product with a vector-approximation file.

Every vector is kept twice: as small cell numbers per dimension, and in full in
a file of its own.  A search scans the cells, which bound each score from above,
then reads full vectors in the order of their bounds until no unread one can
enter the result.  Vectors are compared with those of their own length only.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowscore.llm.storage import new_folder, open_store, write_file
from rowscore.sources.tables import read_table

#: Cells per dimension; a cell number takes half a byte.
CELLS = 16
# Vectors in a shard and queries searched together bound a task's memory.
SHARD_VECTORS = 8192
QUERY_BLOCK = 2048
# Full vectors are read in runs of so many rows.
PAGE = 64
# The score of a place not yet taken; its negative is a valid number too.
NO_SCORE = -np.iinfo(np.int64).max
_SHARD = "n int, width int, ids binary, first binary, low binary, step binary, cells binary, vectors string"


def quantised(vector: Column | str, scale: int) -> Column:
    """Components as whole numbers floor(scale * x); null if the vector or a component is null or not finite."""
    v = F.col(vector) if isinstance(vector, str) else vector
    v = v.cast("array<double>")
    usable = F.size(v) > 0
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable & finite, F.transform(v, lambda x: F.floor(x * scale).cast("long")))


def by_length(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of one length after another, each as a matrix."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for width in np.unique(lengths):
        some = pa.array(lengths == width)
        yield ids.filter(some).to_numpy(), vectors.filter(some).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def make_shard(ids: np.ndarray, vectors: np.ndarray, path: str) -> dict:
    """Cells of some rows, whose full vectors go to a file at ``path``.

    Equal vectors are kept once, with all their ids in ascending order.
    """
    order = np.lexsort((ids, *vectors.T[::-1]))
    ids, vectors = ids[order], vectors[order]
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (vectors[1:] != vectors[:-1]).any(axis=1)
    first = np.append(np.flatnonzero(new), len(ids))
    vectors = vectors[new]
    low = vectors.min(axis=0)
    step = (vectors.max(axis=0) - low) // CELLS + 1
    cells = ((vectors - low) // step).astype(np.uint8)
    if cells.shape[1] % 2:
        cells = np.pad(cells, ((0, 0), (0, 1)))
    packed = cells[:, ::2] << 4 | cells[:, 1::2]
    parts = {"ids": ids, "first": first, "low": low, "step": step, "cells": packed}
    write_file(path, vectors.tobytes())
    return {"n": len(vectors), "width": vectors.shape[1], "vectors": path} | {k: np.ascontiguousarray(v).tobytes() for k, v in parts.items()}


def build_index(vectors: DataFrame, folder: str) -> None:
    """Write the rows (id long, vector array<long>) as shards to ``folder``."""
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("n", pa.int32()), ("width", pa.int32()), *((k, pa.binary()) for k in ("ids", "first", "low", "step", "cells")), ("vectors", pa.string())])
        held: list[pa.RecordBatch] = []

        def close() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            parts = by_length(table["id"].chunk(0), table["vector"].chunk(0))
            return pa.RecordBatch.from_pylist([make_shard(*part, f"{folder}/full/{uuid.uuid4().hex}") for part in parts], schema)

        for batch in batches:
            for at in range(0, len(batch), SHARD_VECTORS):
                held.append(batch.slice(at, SHARD_VECTORS))
                if sum(map(len, held)) >= SHARD_VECTORS:
                    yield close()
                    held = []
        if sum(map(len, held)):
            yield close()

    n = -(-vectors.count() // SHARD_VECTORS)
    vectors.repartition(max(n, 1)).mapInArrow(shards, _SHARD).write.parquet(f"{folder}/cells")


class FullVectors:
    """The full vectors of a shard, each page of which is read when a row of it is first asked for."""

    def __init__(self, file, n: int, width: int):
        self.file, self.rows, self.held = file, np.empty((n, width), dtype=np.int64), np.zeros(-(-n // PAGE), dtype=bool)

    def take(self, rows: np.ndarray) -> np.ndarray:
        pages = np.unique(rows // PAGE)
        for page in pages[~self.held[pages]].tolist():
            part = self.rows[page * PAGE : (page + 1) * PAGE]
            part[:] = np.frombuffer(self.file.read_at(part.nbytes, page * PAGE * 8 * part.shape[1]), dtype=np.int64).reshape(part.shape)
            self.held[page] = True
        return self.rows[rows]


def search_shard(shard: dict, full: FullVectors, queries: np.ndarray, own: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
    """Merge the shard's best rows into each query's best ``scores`` and ``ids`` so far, best first."""
    n, width, k = shard["n"], shard["width"], scores.shape[1]
    part = lambda name: np.frombuffer(shard[name], dtype=np.int64)
    packed = np.frombuffer(shard["cells"], dtype=np.uint8).reshape(n, -1)
    cells = np.stack([packed >> 4, packed & 15], axis=2).reshape(n, -1)[:, :width]
    low, step, members, first = part("low"), part("step"), part("ids"), part("first")
    # A component lies between its cell's lower corner, low + step * cell, and step - 1 above it.
    slope = queries.astype(np.float64) * step
    bounds = slope.astype(np.float32) @ cells.T.astype(np.float32)
    base = queries.astype(np.float64) @ low + np.maximum(queries, 0).astype(np.float64) @ (step - 1)
    # What rounding could take away must not hide a row.
    base += np.abs(slope).sum(axis=1) * CELLS * (width + 2) * 2.0**-23 + np.abs(base) * 1e-12
    for q in range(len(queries)):
        open_ = np.flatnonzero(bounds[q] >= scores[q, -1] - base[q])
        open_ = open_[np.argsort(-bounds[q, open_], kind="stable")]
        at, step_ = 0, 4 * k
        while at < len(open_) and bounds[q, open_[at]] >= scores[q, -1] - base[q]:
            rows = open_[at : at + step_]
            exact = full.take(rows) @ queries[q]
            rows, exact = rows[exact >= scores[q, -1]], exact[exact >= scores[q, -1]]
            # Of equal vectors only the k + 1 smallest ids can count: one may be the query itself.
            sizes = np.minimum(first[rows + 1] - first[rows], k + 1)
            places = np.repeat(first[rows] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            new_ids, new_scores = members[places], np.repeat(exact, sizes)
            other = new_ids != own[q]
            all_ids, all_scores = np.concatenate([ids[q], new_ids[other]]), np.concatenate([scores[q], new_scores[other]])
            best = np.lexsort((all_ids, -all_scores))[:k]
            ids[q], scores[q] = all_ids[best], all_scores[best]
            at, step_ = at + step_, step_ * 2


def search(queries: DataFrame, index: str, k: int) -> DataFrame:
    """The ``k`` rows of highest inner product for every query (id, vector): query_id, rank, vec_id and score.

    The query's own id never counts; ties go to the smaller id.  Vectors of
    another length than the query's take no part.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        store, folder = open_store(index)
        from pyarrow import fs

        files = sorted(f.path for f in store.get_file_info(fs.FileSelector(f"{folder}/cells")) if f.path.endswith(".parquet"))
        for batch in batches:
            for at in range(0, len(batch), QUERY_BLOCK):
                block = batch.slice(at, QUERY_BLOCK)
                parts = [(own, vectors, np.full((len(own), k), NO_SCORE), np.full((len(own), k), np.iinfo(np.int64).max)) for own, vectors in by_length(*block.columns)]
                for path in files:
                    with store.open_input_file(path) as f:
                        for group in pq.ParquetFile(f).iter_batches(batch_size=1):
                            shard = group.to_pylist()[0]
                            for own, vectors, scores, ids in parts:
                                if shard["width"] == vectors.shape[1]:
                                    with store.open_input_file(open_store(shard["vectors"])[1]) as exact:
                                        search_shard(shard, FullVectors(exact, shard["n"], shard["width"]), vectors, own, scores, ids)
                for own, _, scores, ids in parts:
                    found = scores > NO_SCORE
                    row, rank = np.nonzero(found)
                    yield pa.RecordBatch.from_pydict({"query_id": own[row], "rank": pa.array((rank + 1).astype(np.int32)), "vec_id": ids[found], "score": scores[found]})

    blocks = max(-(-queries.count() // QUERY_BLOCK), queries.sparkSession.sparkContext.defaultParallelism)
    return queries.repartition(blocks).mapInArrow(find, "query_id long, rank int, vec_id long, score long")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, over components in 64ths."""
    table = read_table(spark, root, "embeddings")
    vectors = table.select(F.col("vec_id").cast("long").alias("id"), quantised("embedding", 64).alias("vector")).where("id is not null and vector is not null")
    index = new_folder(spark, "vector-index")
    build_index(vectors, index)
    return search(vectors.where("id % 20 = 0"), index, k=20)
