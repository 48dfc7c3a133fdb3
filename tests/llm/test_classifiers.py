import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from rowscore.llm.cotraining import quality_model
from rowscore.llm.texts import blocks
from rowscore.llm.toxicity import Network, train
from tests.llm.rows import documents, texts


def prose(rng, n):
    return " ".join("".join(rng.choice(["ba", "lo", "mi", "ter", "sun"]) for _ in range(rng.randrange(1, 5))) for _ in range(n))


def test_gradients_equal_finite_differences():
    net, rng = Network(), np.random.default_rng(0)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    features = (np.array([3, 4, 5]), np.array([1, 2, 2, 3]), np.array([0, 2, 3, 4]))
    ids, labels = rng.integers(-1, 3, (5, 6)), np.array([0, 1, 1, 0, 1.0])
    ids[:, 0] = 1

    def loss():
        p = 1 / (1 + np.exp(-net.run(net.gates(net.inputs(features)), ids)[0].astype(float)))
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    grad = net.learn(features, ids, labels)
    for name, at in (("turn", (0, 1, 2)), ("enter", (1, 2, 3)), ("read", (0, 3, 1)), ("words", (4, 1)), ("grams", (2, 0)), ("out", (0,))):
        before = net.weights[name][at]
        net.weights[name][at] = before + 0.05
        up = loss()
        net.weights[name][at] = before - 0.05
        down = loss()
        net.weights[name][at] = before
        assert abs((up - down) / 0.1 - grad[name][at]) < 2e-3, name


def test_unseen_toxic_texts_are_found():
    rng = random.Random(1)
    made = [(prose(rng, 150), 0.0) for _ in range(300)]
    # An invented insult with changing endings stands in for toxic words.
    made += [(f"{prose(rng, 70)} grubnak{rng.choice(['a', 'el', 'is'])} {prose(rng, 70)}", 1.0) for _ in range(150)]
    rng.shuffle(made)
    net = train(pa.array([t for t, _ in made[:350]]), np.array([y for _, y in made[:350]]))
    score = np.concatenate([net.score(b) for b in blocks(pa.array([t for t, _ in made[350:]]))])
    assert np.mean((score >= 0.5) == [y > 0 for _, y in made[350:]]) > 0.95
    odd = net.score(next(blocks(pa.array(texts(2)))))
    assert np.isfinite(odd).all() and ((odd >= 0) & (odd <= 1)).all()
    assert train(pa.array(["a", "b"]), np.zeros(2)).score(next(blocks(pa.array(["a"]))))[0] < 0.5


def test_quality_and_all_corpus_steps(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, prose(rng, 120) if i % 3 else " | ".join(prose(rng, 1) + "###" for _ in range(90)), "en", f"s{i % 4}", 500) for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, rows[1][1], "en", "s1", 500), (301, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(0, 300, 2)], "doc_id long, quality int, toxic int")
    model = quality_model(docs, labels)
    unseen = [r for r in rows if r[0] % 2]
    columns = [pa.array([r[k] for r in unseen]) for k in range(1, 5)]
    assert np.mean((model.score(columns)[2] >= 0.5) == [r[0] % 3 > 0 for r in unseen]) > 0.95
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    good = {r[0] for r in rows if r[0] % 3}
    assert len(kept & good) > 0.95 * len(good) and len(kept - good) < 10 and 301 not in kept
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents(spark).select(*docs.columns), str(tmp_path)).columns == docs.columns
