"""Packing of documents into training windows that all hold the same mixture of sources.

Each source is a queue of tokens.  A window is filled by deficit round-robin:
every source is granted its share of the window, sends whole tokens and
carries what it could not send to the next window.  The queues are cut into
stretches of many windows first.  A stretch begins in each queue at the whole
part of its exact share, which is the deficit carried over from the stretch
before, so stretches can be packed by separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowscore.llm.storage import stored
from rowscore.llm.texts import blocks, codes_of
from rowscore.llm.tokens import ENCODE_BYTES, loaded, tokenizer_file
from rowscore.sources.tables import read_table

# Windows in a stretch: few enough for one task's memory, many enough that the
# one part-filled window at the end of each stretch hardly counts.
STRETCH_WINDOWS = 256


def encode_queues(docs: DataFrame, vocabulary: str, end_id: int, doc_id: str, text: str, source: str) -> DataFrame:
    """Token ids of every document with its place in the part of its source's queue that one task read."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, length = loaded(vocabulary, end_id), TaskContext.get().partitionId(), {}
        for batch in batches:
            done = 0
            for run in blocks(batch.column(2), ENCODE_BYTES):
                ids, first = encoder.encode(run)
                own, sources = batch.column(0).slice(done, len(run)), batch.column(1).slice(done, len(run))
                done += len(run)
                starts = []
                for name, size in zip(sources.to_pylist(), np.diff(first).tolist()):
                    starts.append(length.get(name, 0))
                    length[name] = starts[-1] + size
                values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(run), [None, pa.py_buffer(first * 4), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [own, sources, pa.array([part] * len(run), pa.int64()), pa.array(starts, pa.int64()), pa.array(np.diff(first)), values.cast(pa.binary())],
                    ["doc_id", "source", "part", "start", "n_tokens", "ids"],
                )

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.coalesce(F.col(f"`{source}`").cast("string"), F.lit("")).alias("source"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, source string, part long, start long, n_tokens long, ids binary")


def queue_lanes(queues: DataFrame, stretch: int, weights: dict[str, float] | None) -> DataFrame:
    """How each source's queue is dealt over stretches: source, lane_start, lane_size, first_stretch and n_stretches.

    Without weights a source's share is its share of all tokens, so that all
    queues end together.  With weights the wanted mixture lasts until the
    first source runs out; what is left then follows in its own proportions.
    """
    spark = queues.sparkSession
    totals = queues.groupBy("source").agg(F.sum("n_tokens").alias("total"))
    mixed = F.col("total")
    if weights is not None:
        wanted = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, weight double")
        totals = totals.join(wanted, "source", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
        everything = Window.partitionBy()  # one row per source
        totals = totals.withColumn("rounds", F.min(F.when(F.col("weight") > 0, F.col("total") / F.col("weight"))).over(everything))
        mixed = F.least("total", F.floor(F.coalesce("rounds", F.lit(0.0)) * F.col("weight")))
    lanes = totals.select(
        "source",
        F.explode(F.array(
            F.struct(F.lit(0).alias("lane"), F.lit(0).cast("long").alias("lane_start"), mixed.cast("long").alias("lane_size")),
            F.struct(F.lit(1).alias("lane"), mixed.cast("long").alias("lane_start"), (F.col("total") - mixed).cast("long").alias("lane_size")),
        )).alias("l"),
    ).select("source", "l.*").where("lane_size > 0")
    phases = lanes.groupBy("lane").agg(F.ceil(F.sum("lane_size") / stretch).alias("n_stretches"))
    first = F.coalesce(F.sum("n_stretches").over(Window.orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return lanes.join(F.broadcast(phases.withColumn("first_stretch", first)), "lane").drop("lane")  # two rows at most


def fill_windows(sizes: np.ndarray, window: int) -> np.ndarray:
    """Tokens that each source sends to each window, by deficit round-robin; all queues are emptied."""
    left, deficit = sizes.astype(np.int64), np.zeros(len(sizes))
    share = sizes / max(sizes.sum(), 1)
    rows = []
    while left.sum():
        room = min(window, int(left.sum()))
        deficit += room * share
        send = np.minimum(np.maximum(np.floor(deficit), 0).astype(np.int64), left)
        room -= int(send.sum())
        while room:  # whole tokens leave a little room: those owed most go first
            owed = np.where(send < left, deficit - send, -np.inf)
            more = np.argsort(-owed, kind="stable")[: min(room, int((send < left).sum()))]
            send[more] += 1
            room -= len(more)
        deficit -= send
        left -= send
        rows.append(send)
    return np.array(rows, dtype=np.int64).reshape(-1, len(sizes))


def pack(docs: DataFrame, vocabulary: str, end_id: int, window: int = 4096, weights: dict[str, float] | None = None,
         doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Pack all documents into windows of ``window`` tokens, each holding the target mixture of sources.

    Returns one row per piece: doc_id, start (the document's ids before the
    piece), length, ids (little-endian, four bytes each), doc_tokens,
    sequence_id and offset in the window.  Every document ends with
    ``end_id``; a null text is empty, and null sources form one queue.  Only
    the last window of a stretch may need padding.
    """
    stretch = window * STRETCH_WINDOWS
    queues = stored(encode_queues(docs, vocabulary, end_id, doc_id, text, source), "token-queues")
    parts = queues.groupBy("source", "part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("source", "part", F.coalesce(before, F.lit(0)).alias("before"))
    # Stored, so that Spark knows its size when it plans the join with the tokens.
    deal = stored(offsets.join(queue_lanes(queues, stretch, weights), "source"), "queue-deal")

    # A queue's length times its number of stretches can pass 64 bits.
    def stretch_of(position: str) -> str:
        return f"cast((cast({position} + 1 as decimal(19,0)) * cast(n_stretches as decimal(19,0)) - 1) div lane_size as long)"

    def begin_of(nth: str) -> str:
        return f"cast(cast({nth} as decimal(19,0)) * cast(lane_size as decimal(19,0)) div n_stretches as long)"

    placed = (
        queues.join(deal, ["source", "part"])
        .withColumn("at", F.expr("start + before - lane_start"))  # where the document begins in its lane
        .where("at < lane_size and at + n_tokens > 0")
        .withColumn("nth", F.explode(F.expr(f"sequence({stretch_of('greatest(at, 0)')}, {stretch_of('least(at + n_tokens, lane_size) - 1')})")))
        .withColumn("begin", F.greatest("at", F.expr(begin_of("nth"))))
        .withColumn("end", F.least(F.expr("at + n_tokens"), F.expr(begin_of("nth + 1"))))
    )
    pieces = placed.select(
        F.expr("cast(first_stretch + nth as long)").alias("stretch"), "source", F.expr("`begin` + lane_start").alias("queue_at"), "doc_id",
        F.expr("`begin` - at").alias("start"), F.col("n_tokens").alias("doc_tokens"),
        F.expr("substring(ids, cast(4 * (`begin` - at) + 1 as int), cast(4 * (`end` - `begin`) as int))").alias("ids"),
    )

    def fill(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("source", "ascending"), ("queue_at", "ascending")]).combine_chunks()
        values = rows["ids"].chunk(0).cast(pa.large_binary())
        bounds = np.frombuffer(values.buffers()[1], np.int64)[: len(rows) + 1] // 4
        queue = codes_of(rows["source"].chunk(0))[0]
        sizes = np.bincount(queue, weights=np.diff(bounds)).astype(np.int64)
        sent = fill_windows(sizes, window)
        ends = np.cumsum(sizes) - sizes + np.cumsum(sent, axis=0)
        starts = (ends - sent).T.ravel()
        edges = np.unique(np.concatenate([bounds, ends.ravel()]))
        at = edges[:-1]
        row = np.searchsorted(bounds, at, side="right") - 1
        turn = np.searchsorted(starts, at, side="right") - 1
        source_of, nth = turn // len(sent), turn % len(sent)
        ahead = np.cumsum(sent, axis=1) - sent
        return pa.table({
            "doc_id": rows["doc_id"].take(pa.array(row)),
            "start": rows["start"].to_numpy()[row] + at - bounds[row],
            "length": np.diff(edges),
            "ids": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(edges * 4), values.buffers()[2]]).cast(pa.binary()),
            "doc_tokens": rows["doc_tokens"].to_numpy()[row],
            "sequence_id": (rows["stretch"][0].as_py() << 32) + nth,
            "offset": ahead[nth, source_of] + at - starts[turn],
        })

    return pieces.groupBy("stretch").applyInArrow(fill, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document by source into windows of 4096 tokens: one row per piece with a checksum of its ids."""
    docs = read_table(spark, root, "documents")
    pieces = pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
