"""Toxicity scores from a small bidirectional gated recurrent network, trained and run in numpy.

Every word enters as a vector of its own and one of its character n-grams, so
that unseen spellings still carry meaning.  The network reads overlapping
windows of words in both directions, pools its states by attention, and a
document scores as its most toxic window.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowscore.llm.labelled import labelled_sample
from rowscore.llm.texts import Texts, Words, blocks, mix64, split_words
from rowscore.sources.tables import read_table

#: Labelled documents of each class that the network learns from, at most.
TRAIN_PER_CLASS = 2000
WINDOW, STRIDE = 32, 24
WORD_ROWS, GRAM_ROWS = 1 << 15, 1 << 15
WORD_SIZE, GRAM_SIZE, HIDDEN = 6, 6, 12
GRAMS = (3, 5)
#: Clean documents per toxic one for which the probabilities are meant.
CLEAN_PER_TOXIC = 5
EPOCHS, BATCH, RATE = 6, 256, 0.01

_SKIP = np.zeros(256, dtype=bool)
_SKIP[[ord(c) for c in ".,!?;:\"'()"]] = True
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_ROLL = 0x100000001B3


def word_features(distinct: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table rows of distinct words: of the word, and of its character n-grams with each word's first.

    Case and punctuation do not count.
    """
    bounds = np.frombuffer(distinct.buffers()[1], np.int64)[distinct.offset : distinct.offset + len(distinct) + 1]
    raw = np.frombuffer(distinct.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    # A mark before each word makes the n-grams at its beginning differ from the others.
    data = np.insert(_LOWER[raw], bounds[:-1] - bounds[0], 0x5E)
    starts = bounds - bounds[0] + np.arange(len(bounds))
    keep = ~_SKIP[data]
    keep[starts[:-1]] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    data, starts = data[keep].astype(np.uint64), place[starts]
    n = len(data)
    owner_end = np.repeat(starts[1:], np.diff(starts))
    key, grams, at = np.zeros(n, np.uint64), [], []
    for length in range(1, max(GRAMS) + 1):
        shifted = np.zeros(n, np.uint64)
        shifted[: max(n - length + 1, 0)] = data[length - 1 :]
        key = key * np.uint64(_ROLL) + shifted
        if length in GRAMS:
            fits = np.flatnonzero(np.arange(n) + length <= owner_end)
            grams.append((mix64(key[fits] + np.uint64(length)) % np.uint64(GRAM_ROWS)).astype(np.int64))
            at.append(fits)
    at = np.concatenate(at)
    order = np.argsort(at, kind="stable")
    # A word's own row: the sum of its bytes' hashes by position.
    position = np.arange(n) - np.repeat(starts[:-1], np.diff(starts))
    total = np.concatenate([[0], np.cumsum(mix64(data + (position.astype(np.uint64) << np.uint64(8))))]).astype(np.uint64)
    own = mix64(total[starts[1:]] - total[starts[:-1]]) % np.uint64(WORD_ROWS)
    return own.astype(np.int64), np.concatenate(grams)[order], np.searchsorted(at[order], starts)


def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word codes of all overlapping windows, -1 where a short text ends, and the text of each window."""
    counts = np.diff(words.first)
    n = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(counts)), n)
    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    start = np.minimum(nth * STRIDE, np.maximum(counts[text] - WINDOW, 0))  # the last window ends with the text
    at = start[:, None] + np.arange(WINDOW)
    inside = at < counts[text][:, None]
    codes = np.append(words.codes, -1)
    return np.where(inside, codes[np.where(inside, at + words.first[:-1][text][:, None], len(codes) - 1)], -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Weights of the two tables, the two directions, the attention and the output."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        size = WORD_SIZE + GRAM_SIZE
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[-2]), shape).astype(np.float32)
        self.weights = {
            "words": rng.normal(0, 0.05, (WORD_ROWS, WORD_SIZE)).astype(np.float32),
            "grams": rng.normal(0, 0.05, (GRAM_ROWS, GRAM_SIZE)).astype(np.float32),
            "enter": draw(2, size, 3 * HIDDEN), "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32), "turn": draw(2, HIDDEN, 3 * HIDDEN),
            "read": draw(2, HIDDEN, 2), "out": np.zeros(1, np.float32),
        }
        self.scale, self.shift = 1.0, 0.0  # from the best window's value to a probability

    def inputs(self, features: tuple) -> np.ndarray:
        """One vector per distinct word."""
        own, grams, first = features
        out = np.empty((len(own), WORD_SIZE + GRAM_SIZE), np.float32)
        out[:, :WORD_SIZE] = self.weights["words"][own]
        for at in range(0, len(own), 10_000):
            part = first[at : at + 10_001]
            table = np.zeros((part[-1] - part[0] + 1, GRAM_SIZE))
            np.cumsum(self.weights["grams"][grams[part[0] : part[-1]]], axis=0, out=table[1:])
            out[at : at + 10_000, WORD_SIZE:] = (table[part[1:] - part[0]] - table[part[:-1] - part[0]]) / 4
        return out

    def gates(self, inputs: np.ndarray) -> np.ndarray:
        """What each distinct word adds to the gates; the last row, for no word, leaves a state as it is."""
        w = self.weights
        none = np.zeros((2, 1, 3 * HIDDEN), np.float32)
        none[:, :, :HIDDEN] = 30
        return np.concatenate([inputs @ w["enter"] + w["bias"], none], axis=1)

    def run(self, gates: np.ndarray, ids: np.ndarray, trace: list | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The value of every window, and its attention and readings by position."""
        w, (n, length) = self.weights, ids.shape
        state = np.zeros((2, n, HIDDEN), np.float32)
        seen = np.zeros((length, n, 2), np.float32)
        for t in range(length):
            x = np.stack([gates[0][ids[:, t]], gates[1][ids[:, length - 1 - t]]])
            a = state @ w["turn"]
            zr = _sigmoid(x[:, :, : 2 * HIDDEN] + a[:, :, : 2 * HIDDEN])
            z, r = zr[:, :, :HIDDEN], zr[:, :, HIDDEN:]
            new = np.tanh(x[:, :, 2 * HIDDEN :] + r * a[:, :, 2 * HIDDEN :])
            if trace is not None:
                trace.append((state, z, r, new, a[:, :, 2 * HIDDEN :]))
            state = new + z * (state - new)
            read = state @ w["read"]
            seen[t] += read[0]
            seen[length - 1 - t] += read[1]
        focus = np.where(ids.T < 0, -1e9, seen[:, :, 0])
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        return (focus * seen[:, :, 1]).sum(axis=0) + w["out"][0], focus, seen[:, :, 1]

    def learn(self, features: tuple, ids: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy of some windows."""
        w, (n, length) = self.weights, ids.shape
        inputs, trace = self.inputs(features), []
        value, focus, reading = self.run(self.gates(inputs), ids, trace)
        error = (_sigmoid(value) - labels) / n
        d_seen = np.stack([error * focus * (reading - (value - w["out"][0])), error * focus], axis=2).astype(np.float32)
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["out"][0] = error.sum()
        d_gates = np.zeros((2, len(inputs) + 1, 3 * HIDDEN), np.float32)
        d_state = np.zeros((2, n, HIDDEN), np.float32)
        for t in range(length - 1, -1, -1):
            state, z, r, new, a_new = trace[t]
            d_read = np.stack([d_seen[t], d_seen[length - 1 - t]])
            after = new + z * (state - new)
            grad["read"] += after.transpose(0, 2, 1) @ d_read
            d_state = d_state + d_read @ w["read"].transpose(0, 2, 1)
            d_new = d_state * (1 - z) * (1 - new * new)
            d_z, d_r = d_state * (state - new) * z * (1 - z), d_new * a_new * r * (1 - r)
            d_x = np.concatenate([d_z, d_r, d_new], axis=2)
            d_a = np.concatenate([d_z, d_r, d_new * r], axis=2)
            grad["turn"] += state.transpose(0, 2, 1) @ d_a
            d_state = d_state * z + d_a @ w["turn"].transpose(0, 2, 1)
            np.add.at(d_gates[0], ids[:, t], d_x[0])
            np.add.at(d_gates[1], ids[:, length - 1 - t], d_x[1])
        d_gates = d_gates[:, :-1]
        grad["enter"], grad["bias"] = inputs.T @ d_gates, d_gates.sum(axis=1, keepdims=True)
        d_inputs = (d_gates @ w["enter"].transpose(0, 2, 1)).sum(axis=0)
        own, grams, first = features
        np.add.at(grad["words"], own, d_inputs[:, :WORD_SIZE])
        np.add.at(grad["grams"], grams, np.repeat(d_inputs[:, WORD_SIZE:], np.diff(first), axis=0) / 4)
        return grad

    def values(self, texts: Texts) -> np.ndarray:
        """The value of every text's most toxic window; a text without words has the value of no evidence."""
        words = split_words(texts)
        ids, text = windows(words)
        out = np.full(len(texts), -np.inf, np.float32)
        if len(ids):
            gates = self.gates(self.inputs(word_features(words.distinct)))
            for at in range(0, len(ids), 2048):
                np.maximum.at(out, text[at : at + 2048], self.run(gates, ids[at : at + 2048])[0])
        return np.where(np.diff(words.first) > 0, out, self.weights["out"][0])

    def score(self, texts: Texts) -> np.ndarray:
        """The probability that each text is toxic."""
        return _sigmoid(self.scale * self.values(texts).astype(np.float64) + self.shift)


def _evidence(parts: Iterable[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int) -> np.ndarray:
    """How much more often each table row occurs in toxic texts, as a log ratio; 0 for rows of fewer than four texts.

    ``parts`` holds table rows and the text of each, a group of whole texts at a time.
    """
    toxic, both = np.zeros(size), np.zeros(size)
    for rows, text in parts:
        text, rows = np.divmod(np.unique(text * size + rows), size)
        toxic += np.bincount(rows, weights=labels[text], minlength=size)
        both += np.bincount(rows, minlength=size)
    ratio = np.log((toxic + 0.5) / (labels.sum() + 1)) - np.log((both - toxic + 0.5) / ((1 - labels).sum() + 1))
    return np.where(both >= 4, ratio, 0)


def train(texts: pa.Array, labels: np.ndarray) -> Network:
    """Fit a network to labelled texts; with one class only, scores are its share of the sample.

    The first column of both tables starts from how often a word or n-gram
    occurs in either class.  A toxic text is learnt from its most telling
    window, a clean one from that and two others.
    """
    net, rng = Network(), np.random.default_rng(11)
    if len(set(labels.tolist())) < 2:
        net.weights["read"][:] = 0
        net.shift = 4.0 if len(labels) and labels[0] else -4.0
        return net
    whole = next(iter(blocks(texts, 1 << 62)))
    words = split_words(whole)
    features = word_features(words.distinct)
    own, grams, first = features
    owner = np.repeat(np.arange(len(labels)), np.diff(words.first))
    told = _evidence([(own[words.codes], owner)], labels, WORD_ROWS)
    net.weights["words"][:, 0] = np.clip(told, -4, 8) / 4

    def grams_of_texts() -> Iterable[tuple[np.ndarray, np.ndarray]]:
        for at in range(0, len(labels), 100):
            part = slice(words.first[at], words.first[min(at + 100, len(labels))])
            codes, sizes = words.codes[part], np.diff(first)[words.codes[part]]
            yield grams[np.repeat(first[codes] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())], np.repeat(owner[part], sizes)

    told_grams = _evidence(grams_of_texts(), labels, GRAM_ROWS)
    net.weights["grams"][:, 0] = np.clip(told_grams, -4, 8) / 4

    ids, text = windows(words)
    telling = np.append(np.clip(net.inputs(features)[:, [0, WORD_SIZE]], 0, None).sum(axis=1), 0)[ids].max(axis=1)
    order = np.lexsort((-telling, text))
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids)) - np.searchsorted(text[order], text[order])
    chosen = np.flatnonzero((rank == 0) | (labels[text] == 0) & (rng.random(len(ids)) < 2 / np.maximum(np.bincount(text)[text], 1)))
    mean, spread = ({k: np.zeros_like(v) for k, v in net.weights.items()} for _ in range(2))
    step = 0
    for _ in range(EPOCHS):
        rng.shuffle(chosen)
        for at in range(0, len(chosen), BATCH):
            batch = chosen[at : at + BATCH]
            used, inverse = np.unique(ids[batch], return_inverse=True)
            inverse = inverse.reshape(ids[batch].shape) - (used[0] < 0)
            used = used[used >= 0]
            size = np.diff(first)[used]
            part = np.repeat(first[used] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            grad = net.learn((own[used], grams[part], np.concatenate([[0], np.cumsum(size)])), inverse, labels[text[batch]])
            step += 1
            for k, g in grad.items():
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.01 * (g * g - spread[k])
                net.weights[k] -= RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-7)

    # Fit the probability to whole documents, whose score is a maximum over many windows.
    value, scale, shift = np.concatenate([net.values(b) for b in blocks(texts)]).astype(np.float64), 1.0, 0.0
    weight = np.where(labels > 0, 1 / labels.sum(), CLEAN_PER_TOXIC / (1 - labels).sum()) * len(labels) / (1 + CLEAN_PER_TOXIC)
    for _ in range(200):
        p = _sigmoid(scale * value + shift)
        error, curve = weight * (p - (0.98 * labels + 0.01)), weight * np.maximum(p * (1 - p), 1e-4)
        hessian = np.array([[(curve * value * value).sum() + 1e-2, (curve * value).sum()], [(curve * value).sum(), curve.sum() + 1e-2]])
        move = np.linalg.solve(hessian, [(error * value).sum(), error.sum()])
        scale, shift = scale - np.clip(move[0], -1, 1), shift - np.clip(move[1], -1, 1)
    net.scale, net.shift = max(scale, 0.05), shift
    return net


def toxicity(text: Column | str, net: Network) -> Column:
    """The toxicity of a text column, 0 to 1; null counts as empty."""
    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(net.score(b) for b in blocks(column))]))

    return scored(text)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted.

    Ids whose CRC-32 is a multiple of five are held out of training.
    """
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    sample = labelled_sample(docs.select("doc_id", "text"), read_table(spark, root, "labels"), "toxic", TRAIN_PER_CLASS, ~held_out)
    net = train(sample["text"].combine_chunks() if len(sample) else pa.array([], pa.string()), sample["label"].to_numpy().astype(np.float64))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity("text", net).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
