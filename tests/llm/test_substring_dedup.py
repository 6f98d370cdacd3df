"""Removed words equal a comparison of all windows."""

import random

from quayside.llm import substring_dedup as sub


def slow(texts):
    seen, out = {}, {}
    each = [(t or "").encode().split() for t in texts]
    for i, words in enumerate(each):
        for a in range(len(words) - 49):
            seen.setdefault(tuple(words[a:a + 50]), i)
    for i, words in enumerate(each):
        gone = {x for a in range(len(words) - 49) if seen[tuple(words[a:a + 50])] < i for x in range(a, a + 50)}
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return out


def test_cover_has_every_difference():
    assert {(a - b) % sub.PERIOD for a in sub.COVER for b in sub.COVER} == set(range(sub.PERIOD))


def test_against_all_windows(spark):
    rng = random.Random(6)
    make = lambda n: " ".join(rng.choices(["the", "of", "é x", "a", "b", "C"], k=n))
    base = [make(n) for n in (49, 50, 51, 75, 400, 3000)]
    texts = [None, "", " \n", *base, *base[:2], "x " * 130, "x\n" * 60, "x " * 130]
    for _ in range(60):
        words = rng.choice(base).split(" ")
        a = rng.randrange(len(words))
        texts.append("\n".join([make(rng.randrange(90)), *words[a:a + rng.choice([49, 50, 51, 80, 500])], make(rng.randrange(40))]))
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, body string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in sub.remove_repeated_passages(docs).collect()}
    assert got == slow(texts)
    assert sub.remove_repeated_passages(docs.limit(0)).count() == 0
