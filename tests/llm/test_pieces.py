import itertools

import sentencepiece

from rowscore.llm.piece_lattice import SPACE, PieceLattice, decoded, segmentations
from rowscore.llm.tokens import tokenizer_file
from tests.llm.rows import documents

MODEL = tokenizer_file("piece_bpe_32k.model")


def all_ways(lattice, text):
    """Scores of every segmentation of a short text, best first."""
    spelled, scores = (" " + text).replace(" ", SPACE), []
    for cuts in itertools.product([0, 1], repeat=len(spelled) - 1):
        at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(spelled)]
        parts = [spelled[a:b] for a, b in zip(at, at[1:])]
        known = [lattice.scores.get(p) if len(p) > 1 else lattice.scores.get(p, lattice.unknown) for p in parts]
        if None not in known:
            scores.append(sum(known))
    return sorted(scores, reverse=True)


def test_scores_equal_all_segmentations(spark):
    lattice = PieceLattice(MODEL)
    texts = ["hello on", "a,b. the", "x  y", "漢é\n", "nationally", "to be or", ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {}
    for r in sorted(segmentations(docs, MODEL, 5).collect(), key=lambda r: (r.doc_id, r.rank)):
        got.setdefault(r.doc_id, []).append(r)
        assert r.decodes
    for i, text in enumerate(texts[:-1]):
        want = all_ways(lattice, text)[:5]
        assert [r.score for r in got[i]] == want, text
        assert len({bytes(r.ids) for r in got[i]}) == len(want)
    assert [(r.rank, bytes(r.ids)) for r in got[len(texts) - 1]] == [(1, b"")]


def test_odd_documents_decode(spark):
    docs = documents(spark)
    rows = segmentations(docs, MODEL, 3)
    assert rows.where("not decodes").count() == 0
    assert rows.where("rank = 1").count() == docs.count()
    assert segmentations(docs.limit(0), MODEL, 3).count() == 0
    one = sentencepiece.SentencePieceProcessor(model_file=MODEL).encode("plain words")
    ids = spark.createDataFrame([(b"".join(i.to_bytes(4, "little") for i in one),), (None,)], "ids binary")
    assert [r[0] for r in ids.select(decoded("ids", MODEL)).collect()] == ["plain words", None]
