"""Near-duplicate documents by SimHash, with covering tables that miss no pair within the radius.

Each bit position gets a non-zero vector of ``radius + 1`` bits, and each
table compares the positions whose vector has an odd overlap with the table's
own vector.  The vectors of up to ``radius`` differing positions never span
the whole space, so some table looks at none of them: every pair within the
radius has equal keys in at least one table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowscore.llm.components import connected_components
from rowscore.llm.storage import stored
from rowscore.llm.texts import IS_SPACE, Texts, blocks, spans
from rowscore.sources.tables import read_table

# A bucket with more fingerprints is split into blocks that are compared pair by pair.
BUCKET = 2048
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def fingerprints(texts: Texts, shingle: int) -> np.ndarray:
    """The 64-bit SimHash of every text of a run over its word shingles, repeats included."""
    inside = ~IS_SPACE[texts.data]
    starts, ends = spans(texts, inside)
    first = np.searchsorted(starts, texts.bounds)
    # Keep one separator after each word, as a space, so that a shingle is one slice.
    gap = ends[~np.isin(ends, texts.bounds)]
    keep, data = inside.copy(), _LOWER[texts.data]
    keep[gap], data[gap] = True, 0x20
    place = np.zeros(len(keep) + 1, dtype=np.int64)
    np.cumsum(keep, out=place[1:])
    joined = data[keep].tobytes()

    counts = np.diff(first)
    per_text = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    head = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - first[:-1], per_text)
    tail = np.minimum(head + shingle, np.repeat(first[1:], per_text)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(place[starts[head]].tolist(), place[ends[tail]].tolist())), np.uint64, len(head))

    out = np.zeros(len(texts), dtype=np.uint64)
    full = np.flatnonzero(per_text)
    if len(full):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, bounds[:-1][full], axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * ones > per_text[full, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def simhash(text: Column | str, shingle: int) -> Column:
    """The SimHash of a text column as a long; texts without words, nulls included, give zero."""

    @F.arrow_udf("long")
    def hashed(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *(fingerprints(b, shingle) for b in blocks(column))]).view(np.int64))

    return hashed(text)


def covering_masks(radius: int) -> list[int]:
    """Bit masks of the tables: any two values within ``radius`` bits agree under at least one of them."""
    vectors = 2 ** (radius + 1) - 1
    of_bit = [i % vectors + 1 for i in range(64)]
    masks = [sum(1 << i for i in range(64) if (of_bit[i] & v).bit_count() & 1) for v in range(1, vectors + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def local_components(values: np.ndarray, radius: int) -> np.ndarray:
    """The first position in each value's component, linking values within ``radius`` bits of each other."""
    label = np.full(len(values), -1)
    open_ = np.arange(len(values))
    while len(open_):
        seed, queue = open_[0], open_[:1]
        label[seed], open_ = seed, open_[1:]
        while len(queue) and len(open_):
            step = max(1, (1 << 20) // len(open_))
            near = (np.bitwise_count(values[queue[:step], None] ^ values[None, open_]) <= radius).any(axis=0)
            label[open_[near]] = seed
            queue = np.concatenate([queue[step:], open_[near]])
            open_ = open_[~near]
    return label


def near_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links (high, low) that join exactly the ids whose fingerprints are connected within ``radius`` bits.

    ``nodes`` holds one row per fingerprint: id and fingerprint.  Within a
    bucket only a star per component is returned, never all pairs.
    """
    tables = F.explode(F.array(*[F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for t, m in enumerate(covering_masks(radius))]))
    rows = nodes.select("id", "fingerprint", tables.alias("t")).select("id", "fingerprint", "t.*")
    large = rows.groupBy("table", "key").count().where(F.col("count") > BUCKET).select("table", "key", F.ceil(F.col("count") / BUCKET).alias("n_blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("n_blocks"))
    other = F.explode(F.when(F.col("n_blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    dealt = (
        rows.join(stored(large, "large-buckets"), ["table", "key"], "left")
        .withColumn("own", F.coalesce(own, F.lit(0))).withColumn("other", other)
        .select("id", "fingerprint", F.xxhash64("table", "key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come by bucket: the last bucket of a batch waits for its other rows.
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            bucket = rows["bucket"].to_numpy()
            last = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if last:
                yield stars(rows.slice(0, last))
            held = rows.slice(last)
        if held is not None and len(held):
            yield stars(held)

    def stars(found: pa.Table) -> pa.RecordBatch:
        ids, values, bucket = (found[c].to_numpy() for c in ("id", "fingerprint", "bucket"))
        order = np.lexsort((ids, bucket))
        ids, values, bucket = ids[order], values[order].view(np.uint64), bucket[order]
        edges = np.concatenate([[0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(ids)]])
        size = np.diff(edges)
        pairs = edges[:-1][size == 2]  # by far the most: no need to look at them one by one
        pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= radius]
        high, low = [ids[pairs + 1]], [ids[pairs]]
        for a, b in zip(edges[:-1][size > 2].tolist(), edges[1:][size > 2].tolist()):
            label = local_components(values[a:b], radius)
            high.append(ids[a:b])
            low.append(ids[a:b][label])
        high, low = np.concatenate(high), np.concatenate(low)
        return pa.RecordBatch.from_pydict({"high": high[high > low], "low": low[high > low]})

    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInArrow(link, "high long, low long").distinct()


def near_duplicates(docs: DataFrame, shingle: int, radius: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The SimHash group of every row: doc_id, fingerprint and component_id, the smallest id reachable over links.

    Texts link at ``radius`` or fewer differing bits.  Rows with a null id
    form no group of their own: they get the group of their fingerprint if
    another row has it, else null.
    """
    hashed = stored(docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), simhash(F.col(f"`{text}`"), shingle).alias("fingerprint")), "fingerprints")
    nodes = stored(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null"), "fingerprint-ids")
    components = connected_components(near_links(nodes, radius))
    groups = nodes.join(components, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return hashed.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents over four-word shingles within four bits."""
    found = near_duplicates(read_table(spark, root, "documents"), shingle=4, radius=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def drop_near_duplicates(docs: DataFrame, shingle: int, radius: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those whose SimHash group has a smaller id, with their columns unchanged.

    Rows that share an id stay or go together; rows with a null id stay.
    """
    found = near_duplicates(docs, shingle, radius, doc_id, text)
    later = stored(found.where("component_id < doc_id").select(F.col("doc_id").alias("__later")).distinct(), "later-copies")
    return docs.join(later, docs[doc_id] == later["__later"], "left_anti")
