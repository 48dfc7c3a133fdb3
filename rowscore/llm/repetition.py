"""Quality rules on repetition: how much of a text lies in repeated n-grams and repeated lines.

Looping generators, menus and boilerplate repeat themselves; prose hardly
does.  A rolling hash over word codes is extended from one n-gram length to
the next, so each length costs one multiply-add for the windows still in
question.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowscore.llm.texts import Texts, binary_array, blocks, codes_of, mix64, split_words, sums
from rowscore.sources.tables import read_table

#: Largest share of word characters inside later copies of an n-gram, by its number of words.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of word characters inside lines that repeat an earlier line.
LINE_LIMIT = 0.30
#: Fewer words than this are no document.
MIN_WORDS = 10
#: Largest share, in percent, of words inside repeated five-word windows.
WINDOW_PERCENT = 20

SYMBOLS = b"#*$%&|<>"
_ROLL = np.uint64(0x5851F42D4C957F2D)

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_chars long, dup_ngram_share double, base_failed boolean, kept boolean"
)


def _covered(at: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which words lie in a window of ``length`` words starting at one of ``at``."""
    change = np.zeros(n_words + 1, dtype=np.int32)
    change[: n_words] += np.bincount(at, minlength=n_words)[:n_words].astype(np.int32)
    change -= np.bincount(at + length, minlength=n_words + 1).astype(np.int32)
    return np.cumsum(change[:-1]) > 0


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the keys that occur more than once, and of those that occurred before."""
    codes, distinct = codes_of(pa.array(keys))
    again = np.ones(len(keys), dtype=bool)
    seen = np.maximum.accumulate(codes) if len(codes) else codes
    again[:1] = False
    again[1:] = codes[1:] <= seen[:-1]
    return np.bincount(codes, minlength=len(distinct))[codes] > 1, again


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """Repetition measures of every text of a run."""
    words = split_words(texts)
    n, first = len(words.starts), words.first
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    letter = (texts.data & 0xC0) != 0x80
    chars = np.zeros(len(letter) + 1, dtype=np.int64)
    np.cumsum(letter, out=chars[1:])
    word_chars = chars[words.ends] - chars[words.starts]
    total_chars = sums(word_chars, first)

    # Windows still in question: at length 5 all, then only repeated ones.
    value = mix64(words.codes)
    limit = first[1:][owner]
    shortest = min(NGRAM_LIMITS)
    at = np.flatnonzero(np.arange(n) + shortest <= limit)
    key = mix64(owner[at])
    for k in range(shortest):
        key = key * _ROLL + value[at + k]
    share = np.zeros(len(texts))
    over = np.zeros(len(texts), dtype=bool)
    n_repeat = np.zeros(len(texts), dtype=np.int64)
    for length in sorted(NGRAM_LIMITS):
        if length > shortest:
            fits = at + length <= limit[at] if len(at) else np.zeros(0, dtype=bool)
            at, key = at[fits], key[fits]
            key = key * _ROLL + value[at + length - 1]
        repeated, again = _repeats(key)
        if length == shortest:
            n_repeat = sums(_covered(at[repeated], length, n), first)
        part = sums(word_chars * _covered(at[again], length, n), first) / np.maximum(total_chars, 1)
        share = np.maximum(share, part)
        over |= part > NGRAM_LIMITS[length]
        at, key = at[repeated], key[repeated]

    # Lines with a word, compared as exact bytes within their own text.
    newline = texts.data == 0x0A
    cuts = np.flatnonzero(newline)
    starts = np.sort(np.concatenate([texts.bounds[:-1], cuts + 1]))
    ends = np.sort(np.concatenate([cuts, texts.bounds[1:]]))
    line_owner = np.searchsorted(texts.bounds[1:], ends, side="left")
    line_owner = np.minimum(line_owner, max(len(texts) - 1, 0))
    codes, _ = codes_of(binary_array(texts.data[~newline], ends - starts))
    spoken = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, line_owner, codes = starts[spoken], ends[spoken], line_owner[spoken], codes[spoken].astype(np.int64)
    _, again = _repeats(codes * len(texts) + line_owner)
    line_words = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(word_chars, out=line_words[1:])
    inside = line_words[np.searchsorted(words.starts, ends)] - line_words[np.searchsorted(words.starts, starts)]
    n_dup_lines = np.bincount(line_owner[again], minlength=len(texts))
    dup_line_chars = np.bincount(line_owner[again], weights=inside[again], minlength=len(texts)).astype(np.int64)

    is_symbol = np.zeros(256, dtype=bool)
    is_symbol[list(SYMBOLS)] = True
    n_words = np.diff(first)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > WINDOW_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": total_chars,
        "n_symbols": sums(is_symbol[texts.data], texts.bounds),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat,
        "dup_line_chars": dup_line_chars,
        "dup_ngram_share": share,
        "base_failed": failed,
        "kept": ~failed & ~over & (dup_line_chars <= LINE_LIMIT * total_chars),
    }


def repetition(text: Column | str) -> Column:
    """Repetition measures and the keep verdict of a text column, as a struct.

    Null and empty texts have no words and fail.  Whole texts are measured;
    a repeated window is told by a 64-bit hash over exact word codes.
    """

    @F.arrow_udf(f"struct<{', '.join(f.replace(' ', ': ', 1) for f in FIELDS.split(', '))}>")
    def measured(column: pa.Array) -> pa.Array:
        parts = [measure(b) for b in blocks(column)]
        names = [f.split()[0] for f in FIELDS.split(", ")]
        if not parts:
            parts = [measure(Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64)))]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([p[k] for p in parts])) for k in names], names)

    return measured.asNondeterministic()(text)  # so that a filter on the verdict does not measure twice


def keep_varied(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes the repetition rules, with their columns unchanged."""
    names = docs.columns
    kept = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), repetition(F.col(f"`{text}`")).alias("measured"))
    return kept.where("measured.kept").select("row.*")


def repetition_report(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and verdict of every document: doc_id and the measures."""
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", repetition("text").alias("measured")).select("doc_id", "measured.*")
