"""Removal of passages that repeat across documents, found by content-defined chunks of lines.

A passage is a run of at least 50 words over several lines.  A line ends at a
line break or after a sentence, and a long one is folded before the word of
smallest hash, wherever the text stands.  Rolling hashes over the hashes of
consecutive lines choose the chunks: of all groups of three lines well within
any 50 words, the one with the smallest hash is a chunk.  Every passage thus
holds a whole chunk, and the same ones wherever it is pasted.  Only around
chunks that repeat are all runs of 50 words compared, so that a passage is
found to its first and last word.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowscore.llm.storage import join_counted, stored
from rowscore.llm.texts import IS_SPACE, Texts, blocks, mix64, spans
from rowscore.sources.tables import read_table

#: Shorter runs repeat by chance or as quotations and stay.
PASSAGE_WORDS = 50
#: The longest line after folding, in words, and the lines of a chunk.
LINE_WORDS = 5
CHUNK_LINES = 3
# Where a line is folded depends on so many words before and after the place.
# A chunk may therefore begin at so many words of the shortest passage.
_LEAD = LINE_WORDS - 1
_CHOICES = PASSAGE_WORDS - 2 * _LEAD - CHUNK_LINES * LINE_WORDS
_WHOLE = (1 << 31) - 1
_NEXT_LINE = re.compile(rb"(?:\n|[.!?] )\s*\S")
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_BYTE = mix64(np.arange(256))
_STOP = np.isin(np.arange(256), np.frombuffer(b".!?", np.uint8))
# The key of a word at which no line begins.
_NO_CHUNK = np.uint64((1 << 64) - 1)


class SpanHashes:
    """Hashes of the bytes of any spans, from one pass over the data."""

    def __init__(self, data: np.ndarray):
        self.total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data] * np.cumprod(np.full(len(data), _STEP, dtype=np.uint64)), out=self.total[1:])
        self.back = np.cumprod(np.full(len(data), _BACK, dtype=np.uint64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self.total[ends] - self.total[starts]) * self.back[starts])


def sliding(values: np.ndarray, width: int, of: Callable) -> np.ndarray:
    """``of`` (minimum or maximum) over every ``width`` consecutive values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = of(values[:-step], values[step:])
        span += step
    return values


def line_starts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: SpanHashes) -> np.ndarray:
    """The first words of all lines, of which any ``LINE_WORDS`` consecutive words hold one."""
    weight = hashes.of(starts, ends)
    breaks = np.concatenate([[0], np.cumsum(data == 0x0A)])
    weight[1:][(breaks[starts[1:]] > breaks[ends[:-1]]) | _STOP[data[ends[:-1] - 1]]] = 0
    least = sliding(weight, LINE_WORDS, np.minimum)
    return np.flatnonzero(weight == sliding(np.pad(least, LINE_WORDS - 1), LINE_WORDS, np.maximum))


@dataclass
class ChunkKeys:
    """Words of some texts and the hash of the lines that begin at each.

    Text ``i`` has the words from ``first[i]`` on; ``full`` tells where 50
    words of one text begin.  The chunk of such a run begins at one of the
    ``_CHOICES`` places from ``keys[run]`` on; place ``p`` is word ``p + _LEAD``.
    """

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    full: np.ndarray
    keys: np.ndarray
    hashes: SpanHashes | None


def chunk_keys(texts: Texts) -> ChunkKeys:
    starts, ends = spans(texts, ~IS_SPACE[texts.data])
    first = np.searchsorted(starts, texts.bounds)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    full = text[: 1 - PASSAGE_WORDS] == text[PASSAGE_WORDS - 1 :]
    if not full.any():
        return ChunkKeys(starts, ends, first, full[:0], np.zeros(0, np.uint64), None)
    hashes = SpanHashes(texts.data)
    lines = line_starts(texts.data, starts, ends, hashes)
    line = hashes.of(starts[lines[:-1]], ends[lines[1:] - 1])
    groups = len(line) - CHUNK_LINES + 1
    rolling = np.zeros(groups, dtype=np.uint64)
    for k in range(CHUNK_LINES):
        rolling = rolling * np.uint64(_STEP) + line[k : k + groups]
    keys = np.full(len(starts), _NO_CHUNK)
    keys[lines[:groups]] = mix64(rolling)
    return ChunkKeys(starts, ends, first, full, keys[_LEAD : _LEAD + len(full) + _CHOICES - 1], hashes)


def chunk(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key and first word of every chunk, whether its text has it twice, and the index of each text's first chunk."""
    found = chunk_keys(texts)
    if not len(found.full):
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, bool), np.zeros(len(texts) + 1, np.int64)
    least = np.where(found.full, sliding(found.keys, _CHOICES, np.minimum), np.uint64(0))
    at = np.flatnonzero(found.keys == sliding(np.pad(least, _CHOICES - 1), _CHOICES, np.maximum))
    keys, at = found.keys[at], at + _LEAD
    bounds = np.searchsorted(at, found.first)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((keys, text))
    same = (keys[order[1:]] == keys[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    again = np.zeros(len(at), dtype=bool)
    again[order[1:][same]] = True
    return keys.view(np.int64), (at - found.first[text]).astype(np.int32), again, bounds


def lists(columns: list[np.ndarray], counts: np.ndarray, names: list[str]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(c) for c in columns], names))


def line_chunks(text: Column | str) -> Column:
    """The chunks of a text column: key (a hash of the bytes), first word, and whether the text has it before."""

    @F.arrow_udf("array<struct<chunk: long, at: int, again: boolean>>")
    def chunked(column: pa.Array) -> pa.Array:
        parts = [chunk(b) for b in blocks(column)] or [chunk(Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64)))]
        return lists([np.concatenate([p[k] for p in parts]) for k in range(3)], np.concatenate([np.diff(p[3]) for p in parts]), ["chunk", "at", "again"])

    return chunked.asNondeterministic()(text)


def runs_around(text: Column | str, chunks: Column | str) -> Column:
    """All runs of 50 words whose smallest hash is one of the chunks (given by first word): key, start and size in bytes."""

    @F.arrow_udf("array<struct<run: long, start: int, size: int>>")
    def found(column: pa.Array, chunks_: pa.Array) -> pa.Array:
        parts, done = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int64))], 0
        for texts in blocks(column):
            here = chunks_.slice(done, len(texts))
            done += len(texts)
            w = chunk_keys(texts)
            counts = here.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            if not len(w.full):
                parts.append((*parts[0][:3], np.zeros(len(texts), np.int64)))
                continue
            given = np.full(len(w.keys), _NO_CHUNK)
            places = np.repeat(w.first[:-1], counts) + here.flatten().to_numpy(zero_copy_only=False) - _LEAD
            given[places] = w.keys[places]
            at = np.flatnonzero(w.full & (sliding(given, _CHOICES, np.minimum) == sliding(w.keys, _CHOICES, np.minimum)))
            start, end = w.starts[at], w.ends[at + PASSAGE_WORDS - 1]
            bounds = np.searchsorted(at, w.first)
            base = np.repeat(texts.bounds[:-1], np.diff(bounds))
            parts.append((w.hashes.of(start, end).view(np.int64), (start - base).astype(np.int32), (end - start).astype(np.int32), np.diff(bounds)))
        return lists([np.concatenate([p[k] for p in parts]) for k in range(3)], np.concatenate([p[3] for p in parts]), ["run", "start", "size"])

    return found.asNondeterministic()(text, chunks)


_PASSAGE = ["start", "size", "from_doc", "from_content", "from_start"]


def joined_runs(doc: Column | str, content: Column | str, runs: Column | str) -> Column:
    """Overlapping runs whose first copies overlap alike, as one passage each.

    A run that overlaps its own first copy begins where that copy ends.
    """

    @F.arrow_udf("array<struct<start: int, size: int, from_doc: long, from_content: long, from_start: int>>")
    def joined(docs: pa.Array, contents: pa.Array, runs_: pa.Array) -> pa.Array:
        counts = runs_.value_lengths().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(runs_)), counts)
        start, size, from_doc, from_content, from_start = (c.to_numpy(zero_copy_only=False) for c in runs_.flatten().flatten())
        shift, end = start - from_start, start + size
        own = (docs.to_numpy(zero_copy_only=False)[row] == from_doc) & (contents.to_numpy(zero_copy_only=False)[row] == from_content)
        start = np.where(own, np.maximum(start, from_start + size), start)
        order = np.lexsort((end, shift, from_content, from_doc, row))
        row, start, end, shift, from_doc, from_content = (x[order] for x in (row, start, end, shift, from_doc, from_content))
        opens = np.ones(len(row), dtype=bool)
        opens[1:] = start[1:] > end[:-1]
        for x in (row, shift, from_doc, from_content):
            opens[1:] |= x[1:] != x[:-1]
        at = np.flatnonzero(opens)
        last = np.append(at[1:], len(row))[: len(at)] - 1
        columns = [start[at], end[last] - start[at], from_doc[at], from_content[at], start[at] - shift[at]]
        return lists(columns, np.bincount(row[at], minlength=len(runs_)), _PASSAGE)

    return joined.asNondeterministic()(doc, content, runs)


def cut_spans(text: Column | str, cuts: Column | str) -> Column:
    """The text without the given byte spans (start, size); null spans leave it alone.

    Overlapping spans count as one.  A span within a single line stays: a
    shared sentence is a quotation or a disclaimer, not a pasted passage.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans_: pa.Array) -> pa.Array:
        parts = [cut_some(texts.slice(at, 256), spans_.slice(at, 256)) for at in range(0, len(texts), 256)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    def cut_some(texts: pa.Array, spans_: pa.Array) -> pa.Array:
        out = []
        for value, found in zip(texts.cast(pa.large_binary()).to_pylist(), spans_.to_pylist()):
            if found:
                whole = []
                for start, end in sorted((s["start"], s["start"] + s["size"]) for s in found):
                    if whole and start < whole[-1][1]:
                        whole[-1][1] = max(whole[-1][1], end)
                    else:
                        whole.append([start, end])
                kept, at = [], 0
                for start, end in whole:
                    if _NEXT_LINE.search(value, start, end):
                        kept.append(value[at:start])
                        at = end
                value = b"".join([*kept, value[at:]])
                value = value if value.strip() else b""
            out.append(value)
        return pa.array(out, pa.large_binary()).cast(pa.large_string()).cast(pa.string())

    return F.when(F.col(cuts).isNull(), F.col(text)).otherwise(cut(F.col(text), F.col(cuts)))


def remove_repeated_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The same rows with every repeated passage removed but for its first copy.

    The first copy is the one with the smallest document id, then the smallest
    position.  Candidates share a hash; they are removed only when their bytes
    equal the first copy's.  Rows equal in id and text are treated alike, a
    null id counts as -1, null texts stay null, and a text of which nothing
    but white space remains becomes empty.
    """
    names, key = docs.columns, ["doc", "content"]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(f"`{text}`").alias("text"),
        F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(-1)).alias("doc"), F.xxhash64(F.col(f"`{text}`")).alias("content"),
    )
    found = stored(rows.select(*key, F.explode(line_chunks("text")).alias("c")).select(*key, "c.*"), "line-chunks")
    counted = found.groupBy("chunk").agg(F.min("content").alias("a"), F.max("content").alias("b"), F.max("again").alias("again"), F.count("*").alias("n"))
    repeated = stored(counted.where("a != b or again").select("chunk", "n"), "chunks-seen-again")
    chunks = join_counted(found, repeated, "chunk").groupBy(*key).agg(F.collect_set("at").alias("chunks"))

    # Equal texts repeat as a whole; only the first of them is compared with other texts.
    holders = found.select(*key).distinct()
    equal = holders.groupBy("content").agg(F.min("doc").alias("first"), F.count("*").alias("copies"))
    wanted = stored(holders.join(equal, "content").join(chunks, key, "left").where("copies > 1 or chunks is not null"), "repeated-chunks", free_shuffles=True)
    near = stored(
        rows.select(*key, "text").join(wanted, key).dropDuplicates(key)
        .select(*key, "first", "text", F.expr("if(doc = first, chunks, null)").alias("chunks")), "repeating-texts", free_shuffles=True,
    )
    runs = stored(near.where("chunks is not null").select(*key, F.explode(runs_around("text", "chunks")).alias("r")).select(*key, "r.*"), "repeating-runs")
    firsts = stored(runs.groupBy("run").agg(F.min(F.struct(*key, "start")).alias("of"), F.count("*").alias("n")).where("n > 1").select("run", "of"), "first-runs", free_shuffles=True)
    later = runs.join(firsts, "run").where("struct(doc, content, start) != of").groupBy(*key).agg(
        F.collect_list(F.struct("start", "size", F.col("of.doc").alias("from_doc"), F.col("of.content").alias("from_content"), F.col("of.start").alias("from_start"))).alias("runs")
    )
    joined = stored(later.select(*key, F.explode(joined_runs("doc", "content", "runs")).alias("p")).select(*key, "p.*"), "passages", free_shuffles=True)
    passages = joined.unionByName(
        near.where("doc != first").select(*key, F.lit(0).alias("start"), F.lit(_WHOLE).alias("size"), F.col("first").alias("from_doc"), F.col("content").alias("from_content"), F.lit(0).alias("from_start"))
    )

    # Cut the passages' bytes out of their texts and compare them with the first copies'.
    texts = near.select(*key, F.col("text").cast("binary").alias("bytes"))
    copies = passages.join(texts, key).withColumn("bytes", F.expr("substring(bytes, start + 1, size)"))
    sources = texts.select(F.col("doc").alias("from_doc"), F.col("content").alias("from_content"), F.col("bytes").alias("source"))
    cuts = stored(
        copies.join(sources, ["from_doc", "from_content"]).where("substring(source, from_start + 1, size) = bytes")
        .groupBy(*key).agg(F.collect_list(F.struct("start", F.octet_length("bytes").alias("size"))).alias("cuts")),
        "cuts", free_shuffles=True,
    )
    cleaned = rows.join(cuts, key, "left").select("row", cut_spans("text", "cuts").alias("cleaned"))
    return cleaned.select(*[F.col("cleaned").alias(c) if c == text else F.col(f"row.`{c}`") for c in names])


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier document already has, and how many characters went."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", F.char_length("text").alias("before"))
    return remove_repeated_chunks(docs).select("doc_id", "text", (F.col("before") - F.char_length("text")).alias("removed_chars"))
