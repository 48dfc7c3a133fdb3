from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rowscore.llm.packing import fill_windows, pack
from rowscore.llm.storage import new_folder
from rowscore.llm.texts import blocks
from rowscore.llm.tokens import Encoder, tokenizer_file
from rowscore.llm.wavelet import WaveletMatrix, read_shards, write_shards
from tests.llm.rows import documents, texts

# Made-up texts with what a splitter may trip over.
ODD = ["don't I'M we'll 'S", "a  b   c\n\n d \t e", "x y 　z   w", "<|endoftext|> text <|startoftext|>", "a<|endoftext|>  b", "é É, İstanbul ΣΑΣ ß", "1234 56,78. a.b,c ., .", "\x00\x1c\x7f \x85x", " lead", "trail ", "漢字 かな🙂🙂 ok", "WORD.Word,word"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_plain_tokenizer(name):
    rows = ODD + texts(3)
    plain = Tokenizer.from_file(tokenizer_file(name))
    plain.encode_special_tokens = True
    encoder, got = Encoder(tokenizer_file(name), 7), []
    for run in blocks(pa.array(rows, pa.string()), 300):
        ids, first = encoder.encode(run)
        got += [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])]
    assert got == [plain.encode(t or "", add_special_tokens=False).ids + [7] for t in rows]


def test_wavelet_matrix_answers_like_the_sequence():
    ids = np.random.default_rng(1).integers(0, 40, 3000).astype("<u4")
    matrix = WaveletMatrix.of(ids)
    assert (matrix.ids() == ids).all()
    for i in (0, 1, 511, 512, 513, 2999):
        assert matrix.access(i) == ids[i]
        assert matrix.count(int(ids[i]), i) == (ids[:i] == ids[i]).sum()
    for value in (0, 17, 39):
        places = np.flatnonzero(ids == value)
        assert [matrix.find(value, k) for k in range(0, len(places), 9)] == places[::9].tolist()
    assert matrix.count(63) == matrix.count(1 << 20) == 0
    with pytest.raises(IndexError):
        matrix.find(63, 0)


def test_shards_give_back_every_document_in_order(spark):
    docs = documents(spark)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several tasks, several files
    try:
        files = write_shards(docs, new_folder(spark, "test-shards"), tokenizer_file("byte_bpe_50k.json"), 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert files.count() > 1
    got = sorted(read_shards(files).collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    at = 0
    for g, r in zip(got, rows, strict=True):
        ids = np.array(plain.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        assert (g.doc_id, g.start, bytes(g.ids)) == (r.doc_id, at, ids)
        at += len(ids) // 4
    empty = write_shards(docs.limit(0), new_folder(spark, "test-shards"), tokenizer_file("byte_bpe_50k.json"), 0)
    assert read_shards(empty).count() == 0


def test_windows_hold_the_mixture_and_empty_all_queues():
    sizes = np.array([5000, 1, 0, 2500, 2499])
    sent = fill_windows(sizes, 100)
    assert (sent.sum(axis=0) == sizes).all() and (sent >= 0).all() and (sent[:-1].sum(axis=1) == 100).all()
    share = np.cumsum(sent, axis=0) - np.cumsum(sent.sum(axis=1))[:, None] * sizes / sizes.sum()
    assert np.abs(share).max() < 2


@pytest.mark.parametrize("weights", [None, {"src0": 3, "src1": 1}])
def test_every_id_is_packed_once(spark, weights):
    docs = documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = pack(docs, tokenizer_file("word_bpe_49k.json"), 2, window=16, weights=weights).collect()
    plain, by_doc, by_window = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_window[p.sequence_id].append((p.offset, p.length))
    for r in docs.collect():
        own = sorted(by_doc.pop(r.doc_id), key=lambda p: p.start)
        ids = np.array(plain.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4")
        assert b"".join(bytes(p.ids) for p in own) == ids.tobytes()
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    assert not by_doc
    for rows in by_window.values():
        rows.sort()
        assert [o for o, _ in rows] == np.cumsum([0, *(n for _, n in rows[:-1])]).tolist()
        assert sum(n for _, n in rows) <= 16
    assert pack(docs.limit(0), tokenizer_file("word_bpe_49k.json"), 2).count() == 0
