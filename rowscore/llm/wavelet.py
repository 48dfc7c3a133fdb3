"""Token shards as wavelet matrices: one compressed file that answers access, count and occurrence queries.

The ids are stored as bit planes, highest bit first; after each plane the ids
are stably split by that bit.  With a running count of one bits, a position is
followed through the planes in as many steps as an id has bits.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowscore.llm.storage import new_folder, open_store, stored, write_file
from rowscore.llm.texts import blocks
from rowscore.llm.tokens import ENCODE_BYTES, loaded, tokenizer_file
from rowscore.sources.tables import read_table

MAGIC = b"WAVELET1"
# A shard is closed once it holds this many ids; a longer document stands alone.
SHARD_IDS = 1 << 22
# Bytes of a bit plane between two entries of its rank directory.
STRIDE = 64


class BitPlane:
    """A bit vector with constant-time rank and logarithmic select."""

    def __init__(self, packed: np.ndarray, size: int):
        self.packed, self.size = packed, size
        per_block = np.add.reduceat(np.bitwise_count(packed).astype(np.int64), np.arange(0, len(packed), STRIDE)) if len(packed) else np.zeros(0, np.int64)
        self.before = np.concatenate([[0], np.cumsum(per_block)])

    def bit(self, i: int) -> int:
        return int(self.packed[i >> 3] >> (i & 7)) & 1

    def rank(self, bit: int, i: int) -> int:
        """How many of the first ``i`` bits equal ``bit``."""
        block, byte = (i >> 3) // STRIDE, i >> 3
        ones = int(self.before[block]) + int(np.bitwise_count(self.packed[block * STRIDE : byte]).sum())
        if i & 7:
            ones += (int(self.packed[byte]) & ((1 << (i & 7)) - 1)).bit_count()
        return ones if bit else i - ones

    def select(self, bit: int, k: int) -> int:
        """The position of the ``k``-th bit equal to ``bit``, from 0."""
        edges = np.minimum(np.arange(len(self.before)) * STRIDE * 8, self.size)
        counts = self.before if bit else edges - self.before
        block = int(np.searchsorted(counts, k, side="right")) - 1
        bits = np.unpackbits(self.packed[block * STRIDE : (block + 1) * STRIDE], bitorder="little")
        return block * STRIDE * 8 + int(np.flatnonzero(bits == bit)[k - int(counts[block])])


class WaveletMatrix:
    """A sequence of ids held as bit planes."""

    def __init__(self, planes: list[BitPlane], size: int):
        self.planes, self.size = planes, size
        self.zeros = [p.rank(0, size) for p in planes]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(int(ids.max()).bit_length(), 1) if len(ids) else 1
        planes, ids = [], ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for shift in range(bits - 1, -1, -1):
            high = (ids & ids.dtype.type(1 << shift)) != 0
            planes.append(BitPlane(np.packbits(high, bitorder="little"), len(ids)))
            ids = np.concatenate([ids[~high], ids[high]])
        return cls(planes, len(ids))

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for plane, zeros in zip(self.planes, self.zeros):
            bit = plane.bit(i)
            i = plane.rank(bit, i) + bit * zeros
            value = value << 1 | bit
        return value

    def _range(self, value: int, i: int) -> tuple[int, int]:
        start = 0
        for k, (plane, zeros) in enumerate(zip(self.planes, self.zeros)):
            bit = value >> (len(self.planes) - 1 - k) & 1
            start, i = (plane.rank(bit, x) + bit * zeros for x in (start, i))
        return start, i

    def count(self, value: int, i: int | None = None) -> int:
        """How often ``value`` occurs among the first ``i`` ids (all if None)."""
        if value >> len(self.planes):
            return 0
        start, end = self._range(value, self.size if i is None else i)
        return end - start

    def find(self, value: int, k: int) -> int:
        """The position of the ``k``-th occurrence of ``value``, from 0."""
        if not 0 <= k < self.count(value):
            raise IndexError(f"id {value} has no occurrence {k}")
        i = self._range(value, self.size)[0] + k
        for shift, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            bit = value >> shift & 1
            i = plane.select(bit, i - bit * zeros)
        return i

    def ids(self) -> np.ndarray:
        """The whole sequence, read from the lowest plane up."""
        out = np.zeros(self.size, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for shift, plane in enumerate(reversed(self.planes)):
            high = np.unpackbits(plane.packed, count=self.size, bitorder="little").astype(bool)
            zeros = self.size - int(np.count_nonzero(high))
            up = np.empty_like(out)
            up[~high] = out[:zeros]
            up[high] = out[zeros:] | out.dtype.type(1 << shift)
            out = up
        return out.astype("<u4")


def pack_shard(doc_ids: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> list[bytes]:
    """The parts of a shard file: a header, then document ids, document sizes and bit planes, each compressed."""
    known = np.asarray(doc_ids.is_valid())
    raw = [doc_ids.fill_null(0).to_numpy().astype("<i8"), np.packbits(known), np.asarray(sizes, dtype="<i8")]
    matrix = WaveletMatrix.of(ids)
    parts = [pa.compress(np.ascontiguousarray(x), codec="zstd", asbytes=True) for x in [*raw, *(p.packed for p in matrix.planes)]]
    header = json.dumps({"ids": len(ids), "docs": len(sizes), "parts": [len(p) for p in parts]}).encode()
    return [MAGIC, len(header).to_bytes(4, "little"), header, *parts]


def open_shard(data: bytes) -> tuple[pa.Array, np.ndarray, WaveletMatrix]:
    """Document ids, document sizes and the wavelet matrix of a shard file."""
    if data[:8] != MAGIC:
        raise ValueError("not a token shard")
    at = 12 + int.from_bytes(data[8:12], "little")
    header = json.loads(data[12:at])
    size, docs, raw = header["ids"], header["docs"], []
    for k, length in enumerate(header["parts"]):
        full = (8 * docs, (docs + 7) // 8, 8 * docs)[k] if k < 3 else (size + 7) // 8
        raw.append(np.frombuffer(pa.decompress(data[at : at + length], decompressed_size=full, codec="zstd", asbytes=True), dtype=np.uint8))
        at += length
    known = np.unpackbits(raw[1], count=docs).astype(bool)
    doc_ids = pa.array(raw[0].view("<i8"), mask=~known)
    return doc_ids, raw[2].view("<i8"), WaveletMatrix([BitPlane(p, size) for p in raw[3:]], size)


def write_shards(docs: DataFrame, folder: str, vocabulary: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
                 shard_ids: int = SHARD_IDS) -> DataFrame:
    """Encode all texts and write their ids to shard files in ascending ``doc_id`` order.

    Returns the list of files: path, first (ids in all files before it) and
    n_ids.  A null text is empty; rows with a null id come first.  Every
    attempt of a task writes files of its own name and only those of finished
    tasks are listed.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        from pyspark import TaskContext

        encoder, part = loaded(vocabulary, end_id), TaskContext.get().partitionId()
        names, sizes, ids, count = [], [], [], 0

        def close() -> pa.RecordBatch:
            path = f"{folder}/{part:06d}-{count:04d}-{uuid.uuid4().hex}.tokens"
            flat = np.concatenate(ids)
            write_file(path, *pack_shard(pa.concat_arrays(names), np.concatenate(sizes), flat))
            return pa.RecordBatch.from_pydict({"part": [part], "nth": [count], "path": [path], "n_ids": [len(flat)]})

        for batch in batches:
            at = 0
            for run in blocks(batch.column(1), ENCODE_BYTES):
                found, first = encoder.encode(run)
                names.append(batch.column(0).slice(at, len(run)))
                sizes.append(np.diff(first))
                ids.append(found)
                at += len(run)
                if sum(map(len, ids)) >= shard_ids:
                    yield close()
                    names, sizes, ids, count = [], [], [], count + 1
        if names:
            yield close()

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    files = stored(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, "part long, nth long, path string, n_ids long"), "shard-list")
    # One row per file, so that a single window over all of them stays small.
    before = F.sum("n_ids").over(Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1))
    return files.select("path", F.coalesce(before, F.lit(0)).alias("first"), "n_ids")


def read_shards(files: DataFrame) -> DataFrame:
    """Every document of the listed shard files: doc_id, start (ids before it in all files) and ids (little-endian, four bytes each)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["path"])
                with store.open_input_file(path) as f:
                    doc_ids, sizes, matrix = open_shard(f.read())
                ids, ends = matrix.ids(), np.cumsum(sizes)
                at = 0
                while at < len(sizes):  # about a million ids in a batch
                    begin = ends[at] - sizes[at]
                    end = max(at + 1, int(np.searchsorted(ends, begin + (1 << 20))))
                    offsets = np.concatenate([[begin], ends[at:end]]) - begin
                    part = np.ascontiguousarray(ids[begin : ends[end - 1]])
                    values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), end - at, [None, pa.py_buffer(offsets * 4), pa.py_buffer(part)])
                    yield pa.RecordBatch.from_arrays([doc_ids.slice(at, end - at), pa.array(row["first"] + begin + offsets[:-1]), values.cast(pa.binary())], ["doc_id", "start", "ids"])
                    at = end

    return files.repartition(max(files.count(), 1)).mapInArrow(decode, "doc_id long, start long, ids binary")


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document into shard files and read them back: doc_id, start, n_tokens and a checksum of its ids."""
    files = write_shards(read_table(spark, root, "documents"), new_folder(spark, "token-shards"), tokenizer_file("byte_bpe_50k.json"), 0)
    return read_shards(files).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
