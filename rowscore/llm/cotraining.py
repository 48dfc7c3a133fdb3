"""Document quality by co-training: one classifier reads the text, another the page's metadata.

Each round, either classifier labels the unlabelled documents that it is sure
of, and the other learns from them too.  At the end both are calibrated on
documents that neither has learnt from, and their evidence is added up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowscore.llm.labelled import labelled_sample
from rowscore.llm.texts import Texts, blocks, mix64, split_words, sums
from rowscore.sources.tables import read_table

#: Labelled documents of each class and unlabelled documents to learn from, at most.
LABELLED_PER_CLASS = 2000
UNLABELLED = 4000
ROUNDS = 4
#: A view passes on a label only when it is at least this sure of it.
CONFIDENCE = 0.97
#: Documents below this probability of being good are rejected.
KEEP_FROM = 0.5
META = ("lang", "source", "n_chars")
_WIDTH = 1 << 13


def _hashed(values: pa.Array, salt: int) -> np.ndarray:
    """A bucket per value by its bytes; null has a bucket of its own."""
    import xxhash

    return np.array([xxhash.xxh3_64_intdigest(b"\0" if v is None else b"=" + str(v).encode(), salt) % _WIDTH for v in values.to_pylist()], dtype=np.int64)


def text_features(texts: Texts) -> np.ndarray:
    """What a text looks like, one row each: shares of kinds of characters and words, and word lengths."""
    data, words = texts.data, split_words(texts)
    upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    mark = (data > 32) & (data < 127) & ~upper & ~lower & ~((data >= 48) & (data <= 57))
    plain = np.isin(data, np.frombuffer(b".,;:'\"!?()-", np.uint8))
    kinds = [upper, lower, (data >= 48) & (data <= 57), mark & plain, mark & ~plain, data == 0x0A, data == ord("!"), data == ord("|")]
    size = np.maximum(np.diff(texts.bounds), 1)
    shares = [sums(k, texts.bounds) / size for k in kinds]
    n = np.maximum(np.diff(words.first), 1)
    length = np.minimum(words.ends - words.starts, 60)
    letters = np.concatenate([[0], np.cumsum(upper | lower | (data >= 128))])
    bare = letters[words.ends] == letters[words.starts]
    # Words that the same text has had before, by their exact codes.
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    new = np.zeros(len(owner), dtype=bool)
    new[np.unique(owner * max(len(words.distinct), 1) + words.codes, return_index=True)[1]] = True
    per_word = [length / 10, (length > 20).astype(float), bare.astype(float), new.astype(float)]
    rows = [*np.sqrt(shares), *(sums(v, words.first) / n for v in per_word), np.log1p(np.diff(words.first)) / 10]
    return np.column_stack(rows)


def meta_features(lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of language, source and both, and the length as a number; a null length counts as 0."""
    a, b = _hashed(lang, 1), _hashed(source, 2)
    both = (mix64(a * _WIDTH + b) % np.uint64(_WIDTH)).astype(np.int64)
    size = np.log1p(np.maximum(n_chars.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False), 0)) / 10
    return np.column_stack([a, b, both]), np.column_stack([size, size * size])


@dataclass
class View:
    """A logistic regression over numbers and buckets, with its calibration."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    table: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def evidence(self, numbers: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Log odds of a good document."""
        x = (numbers - self.centre) / self.spread
        raw = np.column_stack([x, x * x, np.ones(len(x))]) @ self.weights + self.table[buckets].sum(axis=1)
        return self.scale * raw + self.shift


def _probability(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def fit_view(numbers: np.ndarray, buckets: np.ndarray, labels: np.ndarray) -> View:
    """Fit a view by gradient steps of falling size; labels weigh so that both classes count the same."""
    view = View(numbers.mean(axis=0), numbers.std(axis=0) + 1e-6, np.zeros(2 * numbers.shape[1] + 1), np.zeros(_WIDTH))
    x = (numbers - view.centre) / view.spread
    x = np.column_stack([x, x * x, np.ones(len(x))])
    x = np.clip(x, -6, 6)
    weight = np.where(labels > 0, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)) / len(labels)
    memory, memory_table = np.full(x.shape[1], 1e-8), np.full(_WIDTH, 1e-8)
    for _ in range(400):
        error = (_probability(x @ view.weights + view.table[buckets].sum(axis=1)) - labels) * weight
        slope = x.T @ error + 1e-4 * view.weights
        slope_table = np.bincount(buckets.ravel(), weights=np.repeat(error, buckets.shape[1]), minlength=_WIDTH) + 1e-3 * view.table
        memory, memory_table = memory + slope**2, memory_table + slope_table**2
        view.weights = view.weights - 0.3 * slope / np.sqrt(memory)
        view.table = view.table - 0.03 * slope_table / np.sqrt(memory_table)
    return view


def calibrate(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn a view's evidence into log odds; a view that tells nothing gets a scale near 0."""
    scale, shift = 0.0, 0.0
    for _ in range(100):
        p = _probability(scale * evidence + shift)
        error, curve = p - (0.99 * labels + 0.005), np.maximum(p * (1 - p), 1e-4)
        hessian = np.array([[(curve * evidence**2).sum() + 1, (curve * evidence).sum()], [(curve * evidence).sum(), curve.sum() + 1e-2]])
        move = np.linalg.solve(hessian, [(error * evidence).sum() + scale, error.sum()])
        scale, shift = scale - np.clip(move[0], -0.5, 0.5), shift - np.clip(move[1], -0.5, 0.5)
    return max(scale, 0.0), shift


@dataclass
class QualityModel:
    """Both calibrated views and the share of good documents they were calibrated on."""

    text: View
    meta: View
    prior: float

    def score(self, columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities of a good document: by the text, by the metadata, and by both."""
        parts = [text_features(b) for b in blocks(columns[0])]
        by_text = self.text.evidence(np.clip(np.concatenate(parts), -1e3, 1e3), np.zeros((len(columns[0]), 0), np.int64)) if parts else np.zeros(0)
        buckets, numbers = meta_features(*columns[1:])
        by_meta = self.meta.evidence(numbers, buckets)
        # Both contain the prior log odds, which count once.
        return _probability(by_text), _probability(by_meta), _probability(by_text + by_meta - self.prior)


def co_train(labelled: pa.Table, unlabelled: pa.Table) -> QualityModel:
    """Fit both views to labelled rows (text, lang, source, n_chars, label) and rows without a label.

    A fifth of the labelled rows serves for calibration only.  With one class
    among the labels, every document gets that class.
    """
    def views(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        columns = [rows[c].combine_chunks() for c in ("text", *META)]
        buckets, numbers = meta_features(*columns[1:])
        return np.concatenate([np.zeros((0, 13)), *(text_features(b) for b in blocks(columns[0]))]), buckets, numbers

    labels = labelled["label"].to_numpy().astype(np.float64)
    if len(set(labels.tolist())) < 2:
        sure = 10.0 if not len(labels) or labels[0] else -10.0
        flat = lambda n: View(np.zeros(n), np.ones(n), np.zeros(2 * n + 1), np.zeros(_WIDTH), 1.0, sure)
        return QualityModel(flat(13), flat(2), sure)
    seen, pool = views(labelled), views(unlabelled)
    aside = np.arange(len(labels)) % 5 == 0
    none = np.zeros((len(labels) + len(pool[0]), 0), np.int64)
    guessed = {"text": np.full(len(pool[0]), -1.0), "meta": np.full(len(pool[0]), -1.0)}
    for _ in range(ROUNDS):
        # Each view learns from the labels and from what the other one is sure of.
        taught = {"text": guessed["meta"], "meta": guessed["text"]}
        made = {}
        for name, (numbers, buckets) in {"text": (0, None), "meta": (2, 1)}.items():
            use = taught[name] >= 0
            x = np.concatenate([seen[numbers][~aside], pool[numbers][use]])
            b = none[: len(x)] if buckets is None else np.concatenate([seen[buckets][~aside], pool[buckets][use]])
            view = fit_view(x, b, np.concatenate([labels[~aside], taught[name][use]]))
            held = none[: aside.sum()] if buckets is None else seen[buckets][aside]
            view.scale, view.shift = calibrate(view.evidence(seen[numbers][aside], held), labels[aside])
            sure = _probability(view.evidence(pool[numbers], none[: len(pool[0])] if buckets is None else pool[buckets]))
            guessed[name] = np.where(sure >= CONFIDENCE, 1.0, np.where(sure <= 1 - CONFIDENCE, 0.0, -1.0))
            made[name] = view
    share = np.clip(labels[aside].mean(), 0.01, 0.99)
    return QualityModel(made["text"], made["meta"], float(np.log(share / (1 - share))))


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on a bounded choice of labelled and unlabelled documents."""
    rows = docs.select("doc_id", "text", *META)
    labelled = labelled_sample(rows, labels, "quality", LABELLED_PER_CLASS)
    others = rows.join(labels.select("doc_id").distinct(), "doc_id", "left_anti").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(UNLABELLED)
    return co_train(labelled, rows.join(F.broadcast(others), "doc_id", "left_semi").toArrow().sort_by("doc_id"))


def quality(text: Column | str, lang: Column | str, source: Column | str, n_chars: Column | str, model: QualityModel) -> Column:
    """Quality of documents as a struct: text_score, meta_score, score and kept.  Nulls count as empty or unknown."""
    @F.arrow_udf("struct<text_score: double, meta_score: double, score: double, kept: boolean>")
    def scored(a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        by_text, by_meta, both = model.score([a, b, c, d])
        return pa.StructArray.from_arrays([pa.array(by_text), pa.array(by_meta), pa.array(both), pa.array(both >= KEEP_FROM)], ["text_score", "meta_score", "score", "kept"])

    return scored.asNondeterministic()(text, lang, source, n_chars)  # so that a filter on the verdict does not score twice


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the trained classifier accepts, with their columns unchanged."""
    model = quality_model(docs, labels)
    names = docs.columns
    scored = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), quality("text", *META, model).alias("q"))
    return scored.where("q.kept").select("row.*")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by its text, its metadata and both together."""
    docs = read_table(spark, root, "documents")
    model = quality_model(docs, read_table(spark, root, "labels"))
    return docs.select("doc_id", quality("text", *META, model).alias("q")).select("doc_id", "q.*")
