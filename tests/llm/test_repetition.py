import re
from collections import Counter

from rowscore.llm.repetition import NGRAM_LIMITS, keep_varied, repetition
from tests.llm.rows import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text: str | None) -> dict:
    text = text or ""
    words = WORD.findall(text)

    def covered(n, later):
        windows = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        count, seen, inside = Counter(windows), set(), set()
        for i, w in enumerate(windows):
            if count[w] > 1 and not (later and w not in seen):
                inside.update(range(i, i + n))
            seen.add(w)
        return inside

    seen, dup_lines = set(), []
    for line in text.split("\n"):
        if WORD.search(line):
            if line in seen:
                dup_lines.append(line)
            seen.add(line)
    chars = sum(map(len, words))
    share = [sum(len(words[i]) for i in covered(n, True)) / max(chars, 1) for n in sorted(NGRAM_LIMITS)]
    return {
        "n_words": len(words),
        "word_chars": chars,
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(dup_lines),
        "n_repeat_words": len(covered(5, False)),
        "dup_line_chars": sum(len(w) for line in dup_lines for w in WORD.findall(line)),
        "dup_ngram_share": round(max(share), 9),
    }


def test_measures_equal_a_plain_count(spark):
    docs = documents(spark)
    for row in docs.select("text", repetition("text").alias("m")).collect():
        got = row.m.asDict()
        got["dup_ngram_share"] = round(got["dup_ngram_share"], 9)
        want = by_hand(row.text)
        assert {k: got[k] for k in want} == want, row.text
        assert got["base_failed"] == (want["n_words"] < 10 or 100 * want["n_repeat_words"] > 20 * want["n_words"])
        assert not (got["base_failed"] and got["kept"])


def test_filter_keeps_columns_and_plain_prose(spark):
    prose = " ".join(f"word{i} follows{i * 7}" for i in range(40))
    docs = spark.createDataFrame([(1, prose, 5), (2, "again and again " * 30, 5), (3, None, 5)], "doc_id long, text string, kept int")
    kept = keep_varied(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [1]
    assert keep_varied(docs.limit(0)).count() == 0
