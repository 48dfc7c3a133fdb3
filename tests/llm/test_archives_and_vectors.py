import base64
import gzip
import hashlib
import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rowscore.llm.storage import new_folder, open_store
from rowscore.llm.vector_search import FullVectors, build_index, quantised, search
from rowscore.llm.warc import Archive, read_archives, records, write_archives


def test_pages_survive_archives_cut_anywhere(spark):
    rng = random.Random(3)
    # Made-up pages; one holds bytes that look like a record's beginning.
    big = "<p>" + "".join(rng.choice("abcdefgh é") for _ in range(3000))
    rows = [(i, f"http://x/{i}", t) for i, t in enumerate([None, "", "small", "small", big, big, big, "\x1f\x8b\x08WARC/1.1 漢字" * 200, "a\r\n\r\nb" * 400])] + [(None, None, "no id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = write_archives(pages, new_folder(spark, "test-archives"))
    want = []
    for i, url, text in rows:
        raw = (text or "").encode()
        same = [j for j, _, t in rows if t == text and len(raw) >= 1000]
        copy = bool(same) and i != max(same)
        first = f"urn:page:{max(same)}" if copy else None
        want.append((f"urn:page:{'' if i is None else i}", url, "revisit" if copy else "response", len(raw), hashlib.sha1(raw).hexdigest(), first, None if copy else raw))
    order = lambda rows: sorted(rows, key=str)
    for split in (100, 1000, 1 << 20):
        got = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in read_archives(files, split).collect()]
        assert order(got) == order(want)
    store, path = open_store(files.first().path)
    with store.open_input_file(path) as f:
        whole = f.read()
    damaged = whole[:40] + b"\0" * 8 + whole[48:]
    every = len(list(records(Archive(pa.BufferReader(whole), len(whole)), 0, len(whole))))
    left = list(records(Archive(pa.BufferReader(damaged), len(damaged)), 0, len(damaged)))
    assert len(left) == every - 1
    assert read_archives(write_archives(pages.limit(0), new_folder(spark, "test-archives"))).count() == 0


def test_best_vectors_equal_all_scores(spark):
    rng = np.random.default_rng(5)
    vectors = [[float(x) for x in rng.normal(0, 0.3, 7)] for _ in range(150)]
    vectors += [vectors[0]] * 40 + [[0.0] * 7, None, [], [math.nan] + [0.1] * 6, [math.inf] + [0.1] * 6, [None] + [0.1] * 6]
    rows = spark.createDataFrame(list(enumerate(vectors)), "id long, v array<float>")
    table = rows.select("id", quantised("v", 64).alias("vector")).where("vector is not null")
    usable = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v in enumerate(vectors[:191])}
    assert {r.id for r in table.collect()} == set(usable)
    index = new_folder(spark, "test-vectors")
    build_index(table, index)
    got = {}
    for r in search(table.where("id % 5 = 0"), index, 6).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for q in range(0, 191, 5):
        scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:6]
        assert got[q] == [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    few = table.where(F.col("id") < 3)
    build_index(few, small := new_folder(spark, "test-vectors"))
    assert search(few, small, 6).count() == 6
    build_index(table.limit(0), none := new_folder(spark, "test-vectors"))
    assert search(few, none, 6).count() == 0


def test_vectors_meet_only_those_of_their_length(spark):
    rng = random.Random(6)
    vectors = {i: [rng.randrange(-50, 50) for _ in range(1 + i % 4)] for i in range(80)}
    table = spark.createDataFrame(list(vectors.items()), "id long, vector array<long>")
    build_index(table, index := new_folder(spark, "test-vectors"))
    got = {}
    for r in search(table, index, 3).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    assert got == {q: sorted((-dot(v, w), i) for i, w in vectors.items() if i != q and len(w) == len(v))[:3] for q, v in vectors.items()}


def test_only_pages_in_question_are_read():
    vectors = np.arange(1000)[:, None] * np.ones(4, dtype=np.int64)
    full = FullVectors(pa.BufferReader(vectors.tobytes()), 1000, 4)
    assert (full.take(np.array([999, 5, 6])) == vectors[[999, 5, 6]]).all()
    assert full.held.sum() == 2


def test_archives_of_other_writers_are_read(spark, scratch_dir):
    # Made-up records of the usual kinds, with and without digests.
    def member(kind, block, *more):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{kind}>", *more, f"Content-Length: {len(block)}"]
        return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    page = b"HTTP/1.1 200 OK\r\nContent-Length: 99\r\n\r\n<p>cut short"
    sha1 = hashlib.sha1(b"<p>cut short")
    whole = b"".join([
        member("warcinfo", b"software: x\r\n", "Content-Type: application/warc-fields"),
        member("request", b"GET / HTTP/1.1\r\nHost: x\r\n\r\n", "Content-Type: application/http; msgtype=request"),
        member("response", page, "Content-Type: application/http; msgtype=response", "WARC-Payload-Digest: sha1:" + base64.b32encode(sha1.digest()).decode()),
        member("resource", b"plain", "WARC-Payload-Digest: md5:00"),
        member("revisit", b"", "WARC-Refers-To: <urn:uuid:response>"),
    ])
    path = f"{scratch_dir}/other.warc.gz"
    with open(path, "wb") as f:
        f.write(whole)
    files = spark.createDataFrame([(path, len(whole))], "path string, size long")
    rows = {r.record_type: (r.record_id, r.payload_bytes, r.payload_digest, r.refers_to, r.payload and bytes(r.payload)) for r in read_archives(files, 150).collect()}
    digest = lambda b: hashlib.sha1(b).hexdigest()
    assert rows == {
        "warcinfo": ("urn:uuid:warcinfo", 13, digest(b"software: x\r\n"), None, b"software: x\r\n"),
        "request": ("urn:uuid:request", 0, digest(b""), None, b""),
        "response": ("urn:uuid:response", 12, sha1.hexdigest(), None, b"<p>cut short"),
        "resource": ("urn:uuid:resource", 5, digest(b"plain"), None, b"plain"),
        "revisit": ("urn:uuid:revisit", 0, None, "urn:uuid:response", None),
    }
