"""Small made-up document rows shared by the tests of this folder."""

import random

WORDS = "the of river stone light and wind under north bridge é ß 漢字 a I's #tag $5 && end".split()


def texts(seed: int, n: int = 60, longest: int = 80) -> list[str | None]:
    """Random texts over few words, so that windows and lines repeat, and every odd case once."""
    rng = random.Random(seed)
    out: list[str | None] = [None, "", " ", "\n\n", "\t\x0b\x0c\r", "one", "same line\nsame line\n same line\nsame line", "x " * 300, "  　", "\n".join(["# a b"] * 5)]
    for _ in range(n):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(longest))]
        out.append("".join(w + rng.choice([" ", " ", " ", "  ", "\n", "\r\n"]) for w in words))
    return out + out[-5:]


def documents(spark, seed: int = 1, **sizes):
    """Documents with repeated rows, a null id and an extra column whose name clashes with results."""
    rows = [(i, t, "en", None if i % 7 == 0 else f"src{i % 3}", len(t or ""), i % 2) for i, t in enumerate(texts(seed, **sizes))]
    rows += [rows[-1], (None, "no id but some words", None, None, None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score int")
