"""Ranks and scores equal a full evaluation of every document."""

import math
import random
import re
from collections import Counter

import pytest

from quayside.llm import lexical_search

DOCS = "doc_id long, text string, item_id string, length int"


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def slow(docs, items, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    total = sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, own in wanted.items():
        scored = []
        for doc_id, c in counts:
            damping = 10 + 90 * sum(c.values()) * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * damping))
                        for t in own if t in c)
            scored += [(-score, doc_id)] if score else []
        out += [(item, n + 1, doc_id, -score) for n, (score, doc_id) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("query_terms, cells", [(20_000, 16_000_000), (60, 900)])
def test_against_full_evaluation(spark, monkeypatch, query_terms, cells):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", query_terms)
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    rng = random.Random(8)
    words = ["the", "The", "É", "é", "naïve", "東京", "x1", "İ", *[f"w{n}" for n in range(80)]]
    odds = [1 / (n + 1) for n in range(len(words))]

    def text(longest):
        return "".join(w + rng.choice([" ", "-", "\n", "_", "\x7f"]) for w in rng.choices(words, odds, k=rng.randint(0, longest)))

    docs = [(n, text(60)) for n in range(400)] + [(400 + n, "the w70 w71") for n in range(30)]
    docs += [(900, None), (901, ""), (902, "--"), (903, "w3 " * 30_000), (3, "w5 w6")]
    items = [(n, text(20)) for n in range(12)] + [(50, None), (51, "unheard"), (52, "w70 W71"), (52, "w72"), (None, "w9 w10")]
    got = lexical_search.rank(spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS), spark.createDataFrame(items, "item_id long, text string"), 10)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == slow(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1)], DOCS)
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank(docs.limit(0), items, 10).count() == 0
    assert lexical_search.rank(docs, items.limit(0), 10).count() == 0
    assert [r.doc_id for r in lexical_search.rank(docs, items, 10).collect()] == [1]
