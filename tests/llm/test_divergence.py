import random
import re
from collections import Counter, defaultdict

from rowscore.llm.divergence import BAGS, divergences, plain_words, word_bags

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_hand(rows, min_docs, n_terms):
    docs = defaultdict(list)
    for text, lang, source in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        docs[lang or ""].append((source or "", Counter(words)))
    out = []
    for lang, own in docs.items():
        held = Counter(w for _, c in own for w in c)
        kept = [w for w, n in held.items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (counts[w] + 2) // total for w in kept}

        counts = {s: sum((c for t, c in own if t == s), Counter()) for s in {s for s, _ in own}}
        p = {s: shares(c) for s, c in counts.items()}
        q = shares(sum(counts.values(), Counter()))

        def gap(a, b):
            return (a - b) ** 2 // (a + b)

        for s in counts:
            pairs = [(-sum(gap(p[s][w], p[o][w]) for w in kept), o.encode(), o) for o in counts if o != s]
            terms = [(-gap(p[s][w], q[w]), w.encode(), w) for w in kept if counts[s][w] and p[s][w] > q[w]]
            for part, items in (("pair", pairs), ("term", sorted(terms)[:n_terms])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(sorted(items), 1)]
    return sorted(out)


def test_values_equal_a_plain_count(spark):
    rng = random.Random(1)
    words = ["Haus", "haus", "HÄUSER", "é", "É", "a1b", "漢字", "don't", "x_y", "🙂", "z"] + [f"w{c}" for c in "abcdefgh"]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words[: 6 + i % 14]) + rng.choice([" ", ", ", "\n", "\x00", "-"]) for _ in range(rng.randrange(12)))
        rows.append((None if i % 40 == 3 else text, [None, "", "de", "De", "01", "1"][i % 6], [None, "", "src1", "src2", "é"][rng.randrange(5)]))
    rows += [("only 12 here", "rare", "a"), ("", "rare", "b"), (None, "rare", None), ("12 34", "signs", "a")] + rows[:30]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int").repartition(3)
    assert sorted(map(tuple, divergences(docs, min_docs=10, n_terms=3).collect())) == by_hand(rows, 10, 3)


def test_no_documents(spark):
    assert divergences(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_only_ascii_letters_are_folded_and_only_other_ascii_signs_separate(spark):
    every = "".join(map(chr, range(128))) + "ÀÉİΣßⅧⒶ漢🙂"
    rows = spark.createDataFrame([(1, every), (2, None), (3, ""), (4, "A-B\nc")], "id int, text string")
    got = [r.words for r in rows.orderBy("id").select(plain_words("text").alias("words")).collect()]
    letters = "abcdefghijklmnopqrstuvwxyz"
    assert [w.split() for w in got] == [[letters, letters, "ÀÉİΣßⅧⒶ漢🙂"], [], [], ["a", "b", "c"]]


def test_documents_of_a_source_are_counted_together(spark):
    docs = spark.createDataFrame([(1, "a", "x y x")] * 5 + [(1, "b", "x z")] + [(2, "a", "x"), (2, "a", "")], "number int, source string, text string").coalesce(1)
    got = [tuple(r) for r in docs.mapInArrow(word_bags(3), BAGS).collect()]
    assert sorted(r for r in got if r[2]) == [(1, "a", 5, "y"), (1, "a", 10, "x"), (1, "b", 1, "x z"), (2, "a", 1, "x")]
    # Three documents are enough to know that a word is frequent.
    held = Counter((number, word) for number, _, times, words in got if not times for word in words.split(" "))
    assert held == {(1, "x"): 3, (1, "y"): 3, (1, "z"): 1, (2, "x"): 1}
