"""Byte-level BPE as a finite-state transducer, and decoding of token streams.

A merge vocabulary splits a text's pieces left to right: after every byte there
is one right way to end in a whole token, and a few tokens may still be growing.
That set is a state.  Its moves are worked out from the merges when a text
first needs them; later texts only follow them.  A token is emitted as soon as
all continuations agree on it, which is never later than the longest token.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise, takewhile

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowscore.llm.texts import Texts, binary_array, blocks, codes_of
from rowscore.llm.tokens import tokenizer_file
from rowscore.sources.tables import read_table

#: How texts are split before merging: contractions, words, numbers, signs and white space.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# States and stretches remembered by a worker before it starts afresh; they only save time.
MAX_STATES = 160_000
MAX_STRETCHES = 200_000

# The rank of a merge that doesn't exist.
NEVER = 1 << 62

# First bytes of characters that are certainly no white space.
_SOLID = np.zeros(256, dtype=bool)
_SOLID[0x21:0x7F] = True
_SOLID[0xC3:0xE1] = True
_SOLID[0xE4:0xF5] = True
_STOPS = np.isin(np.arange(256), [ord("."), ord(",")])
_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
# Longer runs of text than elsewhere share more words.
RUN_BYTES = 4 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 lines."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, map(bytes.strip, f)))}


class MergeTransducer:
    """Turns the bytes of one piece into token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        if not all(bytes([b]) in ranks for b in range(256)):
            raise ValueError("the vocabulary must hold every single byte")
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.growing = {token[:n] for token in ranks for n in range(1, len(token))}
        self.histories: dict[int, tuple[list, list] | None] = {}
        self.restart()

    def restart(self) -> None:
        """Forget all states but the first, in which nothing was read."""
        self.allowed: dict[tuple[int | None, int], bool] = {}
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = [(None, (((), b""),))]
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}

    def _history(self, token: int) -> tuple[list, list] | None:
        """How a token's bytes grow together: its first and its last part, each with the rank of the merge that comes next.

        Merges take the lowest rank first, of equals the leftmost.  None if
        they never give the token.
        """
        if token not in self.histories:
            text, find = self.token[token], self.ranks.get
            parts, heads, tails = [text[i : i + 1] for i in range(len(text))], [], []
            while True:
                ranks = [find(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                least = min(ranks, default=NEVER)
                heads.append((parts[0], least))
                tails.append((parts[-1], least))
                if least == NEVER:
                    break
                at = ranks.index(least)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.histories[token] = (heads, tails) if len(parts) == 1 else None
        return self.histories[token]

    def _follows(self, last: int | None, token: int) -> bool:
        """Whether the merges leave ``token`` whole and apart from the token before it."""
        after = self._history(token)
        if after is None or last is None:
            return after is not None
        tails, heads, i, j = self._history(last)[1], after[0], 0, 0
        while True:
            (tail, next_left), (head, next_right) = tails[i], heads[j]
            across = self.ranks.get(tail + head, NEVER)
            if across < next_left and across <= next_right:
                return False
            if next_left <= next_right:
                if next_left == NEVER:
                    return True
                i += 1
            else:
                j += 1

    def _whole(self, state: tuple, byte: bytes) -> tuple[int, ...]:
        """The tokens not yet emitted if a token ends with this byte; there is always one way."""
        last, ways = state
        for waiting, part in ways:  # the longest part comes first
            token = self.ranks.get(part + byte)
            if token is not None:
                pair = waiting[-1] if waiting else last, token
                fits = self.allowed.get(pair)
                if fits is None:
                    fits = self.allowed[pair] = self._follows(*pair)
                if fits:
                    return (*waiting, token)
        raise AssertionError("a single byte is always a token")

    def _build(self, key: int) -> tuple[int, tuple[int, ...]]:
        """The state that a byte leads to, and the tokens that are certain by then.

        A state is the last token emitted and the ways to go on: the tokens
        not yet emitted and the bytes of the one still growing.
        """
        state, byte = self.states[key >> 8], bytes([key & 255])
        last, ways = state
        ways = [(waiting, part + byte) for waiting, part in ways if part + byte in self.growing]
        ways.append((self._whole(state, byte), b""))
        sure: tuple[int, ...] = ()
        if ways[0][0]:  # otherwise the longest part still goes on from the last token
            sure = tuple(t[0] for t in takewhile(lambda t: len(set(t)) == 1, zip(*(waiting for waiting, _ in ways))))
            if sure:
                last, ways = sure[-1], [(waiting[len(sure) :], part) for waiting, part in ways]
            if all(waiting for waiting, _ in ways):
                last = None  # no longer next to anything
        state = last, tuple(ways)
        found = self.numbers.setdefault(state, len(self.states))
        if found == len(self.states):
            self.states.append(state)
        move = self.moves[key] = found, sure
        return move

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """The piece's token ids; a piece that is a token stays whole."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        if len(self.states) > MAX_STATES:
            self.restart()
        at, out, find = 0, [], self.moves.get
        for byte in piece[:-1]:
            key = at << 8 | byte
            at, sure = find(key) or self._build(key)
            if sure:
                out += sure
        return (*out, *self._whole(self.states[at], piece[-1:]))


def _utf8_moves() -> list[list[int]]:
    """The UTF-8 state machine: for each state and byte, the next state; 0 lies between characters.

    States 1 to 3 await as many further bytes.  The last four follow a first
    byte after which the second is restricted.  A byte that can't continue a
    character begins anew.
    """
    first = [0] * 0xC2 + [1] * 30 + [4] + [2] * 12 + [5] + [2] * 2 + [6] + [3] * 3 + [7] + [0] * 11
    moves = [first]
    for low, high, after in ((0x80, 0xC0, 0), (0x80, 0xC0, 1), (0x80, 0xC0, 2), (0xA0, 0xC0, 1), (0x80, 0xA0, 1), (0x90, 0xC0, 2), (0x80, 0x90, 2)):
        moves.append([after if low <= b < high else first[b] for b in range(256)])
    return moves


UTF8_MOVES = _utf8_moves()


class TextStream:
    """The text of a stream of token ids, given out as soon as its characters are complete."""

    def __init__(self, codec: ByteBpe):
        self.codec, self.state, self.held = codec, 0, b""

    def feed(self, ids: list[int]) -> str:
        """The characters completed by these ids; bytes that form none become U+FFFD."""
        data = b"".join(map(self.codec.bytes_of.__getitem__, ids))
        if self.state == 0 and self.codec.broken.isdisjoint(ids):
            return data.decode()
        state, whole = self.state, -len(self.held)
        for at, byte in enumerate(data, 1):
            state = UTF8_MOVES[state][byte]
            if state == 0:
                whole = at
        whole += len(self.held)
        data = self.held + data
        self.state, self.held = state, data[whole:]
        return data[:whole].decode("utf-8", "replace")

    def close(self) -> str:
        """What is left of a stream that ends within a character."""
        self.state, held, self.held = 0, self.held, b""
        return held.decode("utf-8", "replace")


class ByteBpe:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.transducer = MergeTransducer(ranks)
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.broken = frozenset(rank for token, rank in ranks.items() if not self._is_text(token))
        self.known: dict[bytes, tuple[int, ...]] = {}
        self.earlier: dict[bytes, tuple[int, ...]] = {}

    @staticmethod
    def _is_text(token: bytes) -> bool:
        try:
            return token.decode() is not None
        except UnicodeDecodeError:
            return False

    def _stretch(self, stretch: bytes) -> tuple[int, ...]:
        pieces = PIECES.findall(stretch.decode())
        if len(pieces) == 1:
            return self.transducer.encode(stretch)
        return tuple(chain.from_iterable(self.transducer.encode(piece.encode()) for piece in pieces))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a run, and the position of each text's first id."""
        # A piece never runs over a space before a solid character, nor from a letter to a full stop or
        # comma, so the stretches between can be encoded apart, each distinct one once.
        data = texts.data
        cut = np.zeros(len(data) + 1, dtype=bool)
        if len(data) > 1:
            cut[1:-2] = (data[1:-1] == 0x20) & _SOLID[data[2:]]
            cut[1:-1] |= _STOPS[data[1:]] & _LETTERS[data[:-1]]
        cut[texts.bounds] = True
        at = np.flatnonzero(cut)
        codes, distinct = codes_of(binary_array(data, np.diff(at)))
        if len(self.known) > MAX_STRETCHES:
            self.known, self.earlier = {}, self.known
        stretches, known = distinct.to_pylist(), self.known
        for stretch in stretches:
            if stretch not in known:
                known[stretch] = self.earlier.get(stretch) or self._stretch(stretch)
        found = [known[s] for s in stretches]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        # The ids of a stretch follow each other in flat: jump to its first one, then step by one.
        jump = ((np.cumsum(sizes) - sizes)[codes] - (ends - lengths)).astype(np.int32)
        ids = flat[np.arange(lengths.sum(), dtype=np.int32) + np.repeat(jump, lengths)]
        return ids, np.concatenate([[0], ends])[np.searchsorted(at, texts.bounds)]


@lru_cache(maxsize=1)
def loaded(path: str) -> ByteBpe:
    """One codec per worker process, so that what it has learnt serves all its tasks."""
    return ByteBpe(path)


def token_ids(text: Column | str, vocabulary: str) -> Column:
    """Token ids (array of int) of a text column by a vocabulary file; null counts as empty, which has none.

    Characters newer than Unicode 16 are split by the tables of the ``regex`` package.
    """

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        codec, parts = loaded(vocabulary), []
        for run in blocks(column, RUN_BYTES):
            ids, first = codec.encode(run)
            parts.append(pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode(text)


def token_text(ids: Column | str, vocabulary: str) -> Column:
    """The text of a column of token ids; null stays null."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        codec, out = loaded(vocabulary), []
        for row in column:
            stream = TextStream(codec)
            out.append(stream.feed(row.values.to_numpy().tolist()) + stream.close() if row.is_valid else None)
        return pa.array(out, pa.string())

    return decode(ids)


def round_trips(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text, and the text that they decode to: columns doc_id, ids and text.

    Works like ``token_ids`` and ``token_text`` together, in one pass and in
    small batches.  A null text is empty.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = loaded(vocabulary)
        for batch in batches:
            done = 0
            for run in blocks(batch.column(1), RUN_BYTES):
                ids, first = codec.encode(run)
                texts = []
                for a, b in pairwise(first.tolist()):
                    stream = TextStream(codec)
                    texts.append(stream.feed(ids[a:b].tolist()) + stream.close())
                own = batch.column(0).slice(done, len(run))
                done += len(run)
                yield pa.RecordBatch.from_arrays([own, pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids)), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, text string")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again: its number of tokens, and digests of its ids and of the decoded text."""
    found = round_trips(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
