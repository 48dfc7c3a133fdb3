import random
import re

import numpy as np
import xxhash

from rowscore.llm.components import connected_components
from rowscore.llm.line_chunks import remove_repeated_chunks
from rowscore.llm.simhash import covering_masks, drop_near_duplicates, local_components, near_duplicates
from tests.llm.rows import documents


def components_by_hand(n, linked):
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and label[i] != label[j]:
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    return label


def test_some_table_sees_no_difference_within_the_radius():
    rng = random.Random(1)
    for radius in (1, 2, 4):
        masks = covering_masks(radius)
        assert len(masks) == 2 ** (radius + 1) - 1
        for _ in range(2000):
            difference = sum(1 << b for b in rng.sample(range(64), radius))
            assert any(not m & difference for m in masks)


def test_components_of_chains_and_stars(spark):
    chain = [(i + 1, i) for i in range(20, 60)]
    star = [(i, 100) for i in range(101, 160)]
    links = spark.createDataFrame(chain + star + star[:3] + [(99, 5), (98, 5), (98, 7)], "high long, low long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    want = {i: 20 for i in range(21, 61)} | {i: 100 for i in range(101, 160)} | {99: 5, 98: 5, 7: 5}
    assert got == want
    assert connected_components(links.limit(0)).count() == 0


def test_local_components_equal_all_pairs():
    rng = np.random.default_rng(2)
    centre = rng.integers(0, 1 << 62, 6, dtype=np.uint64)
    values = np.array([centre[i % 6] ^ np.uint64(sum(1 << int(b) for b in rng.integers(0, 64, i % 5))) for i in range(120)])
    want = components_by_hand(len(values), lambda i, j: int(values[i] ^ values[j]).bit_count() <= 3)
    assert local_components(values, 3).tolist() == want


def fingerprint(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = [w for w in lowered.replace("\t", " ").replace("\n", " ").replace("\x0b", " ").replace("\x0c", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_all_pairs(spark):
    docs = documents(spark, seed=4, n=40, longest=25)
    rows = [r for r in docs.collect() if r.doc_id is not None]
    prints = {r.doc_id: fingerprint(r.text) for r in rows}
    ids = sorted(prints)
    label = components_by_hand(len(ids), lambda i, j: (prints[ids[i]] ^ prints[ids[j]]).bit_count() <= 4)
    got = near_duplicates(docs, shingle=4, radius=4).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is not None:
            assert r.fingerprint % (1 << 64) == prints[r.doc_id]
            assert r.component_id == ids[label[ids.index(r.doc_id)]]
    kept = drop_near_duplicates(docs, shingle=4, radius=4)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} - {None} == {ids[k] for k in label}
    assert near_duplicates(docs.limit(0), 4, 4).count() == 0


def sentences(rng, n):
    return [" ".join(rng.choice("amber boat cliff dune ember fjord grove heath isle jetty".split()) + str(rng.randrange(10_000)) for _ in range(rng.randrange(6, 12))).capitalize() + "." for _ in range(n)]


def test_shared_passages_go_but_for_the_first_copy(spark):
    rng = random.Random(9)
    passage = sentences(rng, 12)
    own = [sentences(rng, 6) for _ in range(8)]
    rows = [(i, " ".join(o[:3] + passage + o[3:]) if i % 2 else "\n".join(o), "x") for i, o in enumerate(own)]
    odd = [(50, None, "x"), (51, "", "x"), (52, "\n \n", "x"), (None, rows[1][1], "x"), (53, "Short. Short. Short.", "x"), (54, "Short. Short. Short.", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, start string")
    got = {r.doc_id: r.text for r in remove_repeated_chunks(docs).collect()}
    assert remove_repeated_chunks(docs).columns == docs.columns
    assert [got[i] for i in (0, 2, 4, 6, 50, 51, 52, 53, 54)] == [r[1] for r in (*rows[::2], *odd[:3], *odd[4:])]
    assert got[None] == rows[1][1]  # a null id comes first
    for i in (3, 5, 7):
        assert got[i].split() == " ".join(own[i]).split()
    assert remove_repeated_chunks(docs.limit(0)).count() == 0


def test_a_repeated_passage_of_short_lines_goes(spark):
    rng = random.Random(10)
    passage = "\n".join(" ".join(s.split()[:5]) for s in sentences(rng, 14))
    own = ["\n".join(sentences(rng, 4)) for _ in range(4)]
    docs = spark.createDataFrame([(i, f"{o}\n{passage}\n{o[::-1]}") for i, o in enumerate(own)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_chunks(docs).collect()}
    assert got == {i: f"{o}\n{passage if i == 0 else ''}\n{o[::-1]}" for i, o in enumerate(own)}


def test_every_passage_of_fifty_words_goes_to_its_ends(spark):
    rng = random.Random(11)
    rows, want = [], {}
    for k in range(40):
        words = " ".join(sentences(rng, 12)).split()
        at = rng.randrange(12)
        passage = " ".join(words[at : at + 50 + k % 7])
        for i in (2 * k, 2 * k + 1):
            before, after = f"Own {i} " + " ".join(sentences(rng, 3)), " ".join(sentences(rng, 3)) + f" end {i}"
            rows.append((i, f"{before} {passage} {after}"))
            want[i] = f"{before}  {after}" if i % 2 else rows[-1][1]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_chunks(docs).collect()} == want


def test_a_text_that_repeats_itself_keeps_its_first_passage(spark):
    docs = spark.createDataFrame([(1, "Row. " * 200), (2, "Row. " * 200)], "doc_id long, text string")
    got = {r.doc_id: r.text.split() for r in remove_repeated_chunks(docs).collect()}
    assert got == {1: ["Row."] * 50, 2: []}


def test_a_lone_shared_sentence_stays(spark):
    rng = random.Random(12)
    shared = [" ".join(" ".join(sentences(rng, 9)).replace(".", "").split()[:n]) + "." for n in (20, 60)]
    rows = [(i, " ".join([*sentences(rng, 5), shared[i % 2], *sentences(rng, 5)])) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_chunks(docs).collect()} == dict(rows)


def without_earlier_runs(docs):
    """Every 50 words that an earlier place has too, removed where they span several lines."""
    seen, out = set(), {}
    for i, text in docs:
        words = list(re.finditer(r"\S+", text))
        runs = [(a.start(), b.end()) for a, b in zip(words, words[49:])]
        cuts = []
        for start, end in runs:
            if text[start:end] in seen:
                if cuts and start < cuts[-1][1]:
                    cuts[-1][1] = end
                else:
                    cuts.append([start, end])
        seen |= {text[a:b] for a, b in runs}
        for start, end in reversed(cuts):
            if re.search(r"(\n|[.!?] )\s*\S", text[start:end]):
                text = text[:start] + text[end:]
        out[i] = text
    return out


def test_removed_passages_equal_a_search_of_all_runs(spark):
    rng = random.Random(13)
    passages = [rng.choice([" ", "\n"]).join(sentences(rng, rng.randrange(3, 12))) for _ in range(12)]
    docs = []
    for i in range(120):
        parts = sentences(rng, 3)
        for _ in range(rng.randrange(4)):
            words = rng.choice(passages).split(" ")
            at = rng.randrange(max(len(words) - 45, 1))
            parts += [" ".join(words[at : at + rng.randrange(40, 90)]), *sentences(rng, 2)]
        docs.append((i, rng.choice([" ", "\n", "\n\n"]).join(parts)))
    want = without_earlier_runs(docs)
    assert sum(want[i] != t for i, t in docs) > 30
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_chunks(rows).collect()} == want
