"""N-best segmentation of texts into the pieces of a SentencePiece model, and decoding.

A text's possible segmentations form a lattice of pieces.  A forward pass
finds the best score of every prefix; a backward A* search uses these scores
as its exact estimate and so meets complete segmentations in order of their
score.  No piece holds a letter before a space, so the lattice falls apart at
spaces: each distinct stretch is solved once, and a text's n best
segmentations combine the cheapest changes to its stretches.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowscore.llm.texts import Texts, binary_array, blocks, codes_of
from rowscore.llm.tokens import tokenizer_file
from rowscore.sources.tables import read_table

# A worker starts a new set of solved stretches after this many and keeps the one before.
CACHE_STRETCHES = 300_000
# Bytes of text segmented at once.
RUN_BYTES = 4 << 20
#: How far below the worst piece a character without a piece scores.
UNKNOWN_PENALTY = 10.0
SPACE = "▁"
_STOPS = np.zeros(256, dtype=bool)
_STOPS[[ord("."), ord(",")]] = True
_LETTERS = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


class PieceLattice:
    """The pieces and scores of a model file, and the solutions of stretches met so far."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = {model.id_to_piece(i): i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.ids, self.longest = plain, max(map(len, plain))
        self.unknown = min(model.get_score(i) for i in plain.values()) - UNKNOWN_PENALTY
        # Every prefix of a piece, so that a search along a stretch can stop early.
        self.scores: dict[str, float | None] = {p[:n]: None for p in plain for n in range(1, len(p))}
        self.scores.update({p: self.unknown for p in self.scores if len(p) == 1})
        self.scores.update({p: model.get_score(i) for p, i in plain.items()})
        if any(a != SPACE and (b == SPACE or b in ".," and a.isascii() and a.isalpha()) for p in plain for a, b in zip(p, p[1:])):
            raise ValueError("the model has pieces that run over a space or a full stop")
        self.bytes_of = [b""] * len(ids)
        for piece, i in plain.items():
            self.bytes_of[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([b])
        self.solved: dict[bytes, tuple[float, float, bytes]] = {}
        self.earlier: dict[bytes, tuple[float, float, bytes]] = {}

    def forward(self, stretch: str) -> tuple[list[float], float, list[int]]:
        """Every prefix's best score, the second best score of the whole, and where each prefix's last piece starts.

        Of equal scores the one with the longest last piece counts as best.
        """
        n, scores, find = len(stretch), self.scores, self.scores.get
        best, second, back = [0.0] + [-np.inf] * n, [-np.inf] * (n + 1), [0] * (n + 1)
        for i in range(n):
            top, runner = best[i], second[i]
            for j in range(i + 1, n + 1):
                score = find(stretch[i:j], 1.0)
                if score is None:  # only the beginning of a piece
                    continue
                if score > 0:  # no piece begins like this
                    if j > i + 1:
                        break
                    score = scores[stretch[i]] = self.unknown
                value = top + score
                if value > best[j]:
                    second[j] = max(best[j], runner + score)
                    best[j], back[j] = value, i
                elif value > second[j]:
                    second[j] = value
        return best, second[n], back

    def n_best(self, stretch: str, n: int) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations (score, ids), best first; of equal scores, longer last pieces first."""
        best, _, _ = self.forward(stretch)
        agenda: list[tuple] = [(-best[-1], 0, len(stretch), 0.0, ())]
        found, count = [], 0
        while agenda and len(found) < n:
            estimate, _, at, score, starts = heapq.heappop(agenda)
            if at == 0:
                found.append((-estimate, self.encoded(stretch, starts)))
                continue
            for start in range(max(0, at - self.longest), at):
                piece = self.scores.get(stretch[start:at])
                if piece is not None:
                    count += 1
                    heapq.heappush(agenda, (-(best[start] + piece + score), count, start, piece + score, (start, *starts)))
        return found

    def encoded(self, stretch: str, starts: tuple[int, ...]) -> bytes:
        """The ids of the pieces that begin at ``starts``; a character without a piece becomes its bytes."""
        ids: list[int] = []
        for a, b in zip(starts, (*starts[1:], len(stretch))):
            found = self.ids.get(stretch[a:b])
            ids += [found] if found is not None else [self.byte_ids[x] for x in stretch[a:b].encode()]
        return array("I", ids).tobytes()

    def solve(self, raw: bytes) -> tuple[float, float, bytes]:
        """A stretch's best score, its lead over the second best, and its best ids."""
        stretch = raw.decode().replace(" ", SPACE)
        best, second, back = self.forward(stretch)
        at, starts = len(stretch), []
        while at:
            at = back[at]
            starts.append(at)
        return best[-1], best[-1] - second, self.encoded(stretch, tuple(reversed(starts)))

    def segment(self, texts: Texts, n: int) -> list[list[tuple[float, bytes]]]:
        """The ``n`` best segmentations of every text of a run; an empty text has one, without pieces."""
        filled = texts.bounds[:-1] < texts.bounds[1:]
        data = np.insert(texts.data, texts.bounds[:-1][filled], 0x20)  # a text begins with a space
        bounds = texts.bounds + np.concatenate([[0], np.cumsum(filled)])
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20) | _STOPS[data[1:]] & _LETTERS[data[:-1]]
        cut[bounds] = True
        at = np.flatnonzero(cut)
        codes, distinct = codes_of(binary_array(data, np.diff(at)))
        if len(self.solved) > CACHE_STRETCHES:
            self.solved, self.earlier = {}, self.solved
        stretches = distinct.to_pylist()
        for s in stretches:
            if s not in self.solved:
                self.solved[s] = self.earlier.get(s) or self.solve(s)
        solved = [self.solved[s] for s in stretches]
        score, lead = (np.array([s[k] for s in solved]) for k in (0, 1))
        first = np.searchsorted(at, bounds)
        leads, total = lead[codes], np.concatenate([[0.0], np.cumsum(score[codes])])
        total = np.diff(total[first])
        out = []
        for t, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            parts = [solved[c][2] for c in codes[a:b].tolist()]
            # A change dearer than n - 1 others can be in none of the n best.
            own = leads[a:b]
            cheap = np.argsort(own, kind="stable")[: n - 1] if len(own) < 4 * n else self._cheapest(own, n - 1)
            choices: list[tuple[float, tuple]] = [(0.0, ())]
            for k in cheap.tolist():
                if own[k] < np.inf:
                    options = self._options(stretches[codes[a + k]], n)
                    choices = heapq.nsmallest(n, ((c + options[0][0] - s, (*way, (k, ids)) if o else way) for c, way in choices for o, (s, ids) in enumerate(options)), key=lambda x: x[0])
            found = []
            for cost, way in choices:
                changed = parts.copy() if way else parts
                for k, ids in way:
                    changed[k] = ids
                found.append((float(total[t]) - cost, b"".join(changed)))
            out.append(found)
        return out

    @staticmethod
    def _cheapest(leads: np.ndarray, k: int) -> np.ndarray:
        limit = np.partition(leads, k - 1)[k - 1] if k else -np.inf
        near = np.flatnonzero(leads <= limit)
        return near[np.argsort(leads[near], kind="stable")][:k]

    @lru_cache(maxsize=100_000)
    def _options(self, raw: bytes, n: int) -> list[tuple[float, bytes]]:
        return self.n_best(raw.decode().replace(" ", SPACE), n)

    def decode(self, ids: bytes) -> bytes:
        """The text of a segmentation, without the space it began with."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))[1:]


@lru_cache(maxsize=1)
def loaded(path: str) -> PieceLattice:
    return PieceLattice(path)


def segmentations(docs: DataFrame, model: str, n: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``n`` best segmentations of every text, one row each: doc_id, rank, score, ids and decodes.

    Ids are little-endian, four bytes each; ``decodes`` tells whether they
    give back the text.  A text with fewer segmentations gives fewer rows;
    null counts as empty, which has one without pieces.
    """
    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = loaded(model)
        for batch in batches:
            done = 0
            for run in blocks(batch.column(1), RUN_BYTES):  # n copies of the ids leave in small batches
                found, raw = lattice.segment(run, n), run.data.tobytes()
                rows = [
                    (i, k + 1, score, ids, lattice.decode(ids) == raw[run.bounds[i] : run.bounds[i + 1]])
                    for i, ways in enumerate(found) for k, (score, ids) in enumerate(ways)
                ]
                at, rank, score, ids, same = zip(*rows)
                own = batch.column(0).slice(done, len(run)).take(pa.array(at))
                done += len(run)
                yield pa.RecordBatch.from_arrays([own, pa.array(rank, pa.int32()), pa.array(score), pa.array(ids, pa.binary()), pa.array(same)], ["doc_id", "rank", "score", "ids", "decodes"])

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(segment, "doc_id long, rank int, score double, ids binary, decodes boolean")


def decoded(ids: Column | str, model: str) -> Column:
    """The texts of a column of piece ids."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        lattice = loaded(model)
        return pa.array([None if v is None else lattice.decode(v).decode("utf-8", "replace") for v in column.to_pylist()], pa.string())

    return decode(ids)


def best_segmentations(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """The four best segmentations of every document, one row each, and whether each decodes to the text."""
    model = tokenizer_file("piece_bpe_32k.model")
    found = segmentations(read_table(spark, root, "documents"), model, n)
    return found.select("doc_id", "rank", "score", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"), "decodes")
