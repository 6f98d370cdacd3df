"""Fingerprints and groups equal a brute-force comparison of all pairs."""

import random

import numpy as np
import xxhash

from quayside.llm import simhash_dedup as sim
from quayside.llm.components import connected_components


def slow_print(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(items, linked):
    lead = {x: x for x in items}

    def top(x):
        while lead[x] != x:
            x = lead[x]
        return x

    for x in items:
        for y in items:
            if x < y and linked(x, y):
                a, b = sorted((top(x), top(y)))
                lead[b] = a
    return {x: top(x) for x in items}


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 160)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    links += [links[0], (7, 7), (500, 500)]
    nodes = {x for a, b in links for x in (a, b) if a != b}
    both = {*links, *((b, a) for a, b in links)}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == groups_of(sorted(nodes), lambda x, y: (x, y) in both)
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_links_of_fingerprints(spark):
    rng = random.Random(2)
    prints = {0, 2**64 - 1, 1 << 63}
    for _ in range(12):
        center = rng.getrandbits(64)
        for _ in range(25):
            center ^= sum({1 << rng.randrange(64) for _ in range(rng.randrange(6))})
            prints.add(center)
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    links = sim.close_pairs(spark.createDataFrame([(p,) for p in signed], "print long"))
    got = {r.node: r.component for r in connected_components(links, "print", "anchor").collect()}
    want = groups_of(sorted(signed), lambda x, y: ((x ^ y) & (2**64 - 1)).bit_count() <= 3)
    assert {x: got.get(x, x) for x in signed} == want


def test_documents(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=4)) for _ in range(300)]
    base = " ".join(rng.choices(words, k=400))
    texts = [None, "", " \n", "One", "one", "one TWO", base, base.upper(), base + " more", base.replace(words[3], "new"),
             *(" ".join(rng.choices(words, k=30)) for _ in range(20)), "É x y", "é x y"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    got = {r.doc_id: (r.print & (2**64 - 1), r.component_id) for r in sim.near_duplicate_groups(docs).collect()}
    prints = [slow_print(t) for t in texts]
    want = groups_of(range(len(texts)), lambda x, y: (prints[x] ^ prints[y]).bit_count() <= 3)
    assert got == {i: (prints[i], want[i]) for i in range(len(texts))}
    assert sim.near_duplicate_groups(docs.limit(0)).count() == 0
