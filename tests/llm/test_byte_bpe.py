import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from rowscore.llm.byte_bpe import PIECES, ByteBpe, MergeTransducer, TextStream, encoded_documents, token_ids, token_text
from rowscore.llm.texts import blocks
from rowscore.llm.tokens import tokenizer_file
from tests.llm.rows import documents, texts

# Made-up texts with what a splitter or a merger may trip over.
ODD = [
    "don't I'M we'll 'S", "a  b   c\n\n d \t e ", "x y 　z   w", "<|endoftext|>", "1234 56,78. a.b,c ., .", "\x00\x1c\x7f \x85x", "漢字 かな🙂🙂 ok 👩‍👩‍👧", "a" * 3000, "ab" * 999 + "é" * 500,
    "Donaudampfschifffahrtsgesellschaftskapitän", " " * 700 + "end", "\n" * 301, "=" * 400 + "-" * 77, "́́ab́", "ÀÉÎõü ÀÉÎõü",
]


@pytest.fixture(scope="module")
def codec():
    return ByteBpe(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def plain(codec):
    return tiktoken.Encoding("own", pat_str=PIECES.pattern, mergeable_ranks=codec.transducer.ranks, special_tokens={})


def test_ids_equal_those_of_the_plain_library(codec, plain):
    rng = random.Random(1)
    noise = ["".join(rng.choice("aeinrst 'ÀéüñÇß漢語🙂\n.,1") for _ in range(rng.randrange(60))) for _ in range(2000)]
    rows, got = [None, *ODD, *texts(5), *noise], []
    for run in blocks(pa.array(rows, pa.string()), 5000):
        ids, first = codec.encode(run)
        got += [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])]
    assert got == [plain.encode_ordinary(t or "") for t in rows]


def test_small_vocabularies_with_unreachable_tokens():
    # Made-up merges: "abc" can only come from "ab", and "cab" from nothing.
    rng = random.Random(2)
    for seed in range(30):
        rng.seed(seed)
        ranks = {bytes([b]): b for b in range(256)}
        for _ in range(25):
            ranks.setdefault("".join(rng.choice("abc") for _ in range(rng.randrange(2, 6))).encode(), len(ranks))
        transducer = MergeTransducer(ranks)
        library = tiktoken.Encoding("own", pat_str=r"\p{L}+", mergeable_ranks=ranks, special_tokens={})
        for _ in range(200):
            word = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 40)))
            assert list(transducer.encode(word.encode())) == library.encode_ordinary(word), (seed, word)


def test_tokens_leave_before_the_end(codec):
    transducer = codec.transducer
    at, behind = 0, 0
    for byte in b"abcdefghij" * 300:
        key = at << 8 | byte
        at, sure = transducer.moves.get(key) or transducer._build(key)
        behind += 1 - sum(len(transducer.token[t]) for t in sure)
        assert behind <= 2 * max(map(len, transducer.ranks))


def test_text_appears_as_soon_as_characters_are_complete(codec, plain):
    text = "né 漢字🙂 ok"
    single = [codec.transducer.ranks[bytes([b])] for b in text.encode()]
    stream, seen = TextStream(codec), []
    for i in single:
        seen.append(stream.feed([i]))
    assert [s for s in seen if s] == list(text) and stream.close() == ""
    rng = random.Random(3)
    for _ in range(500):  # ids in any order decode like the library, in any portions
        ids = [rng.choice(single) if rng.random() < 0.6 else rng.randrange(50_256) for _ in range(rng.randrange(12))]
        cut = rng.randrange(len(ids) + 1)
        assert stream.feed(ids[:cut]) + stream.feed(ids[cut:]) + stream.close() == plain.decode(ids), ids


def test_columns_give_back_every_text(spark, plain):
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = documents(spark).withColumn("ids", token_ids("text", vocabulary)).withColumn("again", token_text("ids", vocabulary))
    for r in docs.collect():
        assert (r.ids, r.again) == (plain.encode_ordinary(r.text or ""), r.text or "")
    assert docs.limit(0).count() == 0
    assert spark.sql("select cast(null as array<int>) ids").select(token_text("ids", vocabulary)).first()[0] is None


def test_digests_of_a_table(spark, scratch_dir, plain):
    documents(spark).withColumn("ids", F.lit(1)).write.parquet(f"{scratch_dir}/documents.parquet")
    text = {r.doc_id: r.text or "" for r in documents(spark).collect()}
    for r in encoded_documents(spark, scratch_dir).collect():
        ids = plain.encode_ordinary(text[r.doc_id])
        assert (r.n_tokens, r.decoded_sha256) == (len(ids), hashlib.sha256(text[r.doc_id].encode()).hexdigest())
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
