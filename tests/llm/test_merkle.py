"""Roots, proofs and verdicts equal a plain tree built in memory."""

import hashlib
import random
import zlib

from quayside.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, change=0):
    doc_id, text, lang, source, n_chars = row
    values = [doc_id, source, lang, n_chars if n_chars is None else n_chars + change, text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, at, claimed):
    """Root above ``nodes``, the siblings of one of them and where its claimed digest leads."""
    proof = []
    while len(nodes) > 1:
        pair = nodes[at - at % 2:at - at % 2 + 2]
        proof += [h for i, h in enumerate(pair) if i != at % 2]
        claimed = sha("".join(claimed if i == at % 2 else h for i, h in enumerate(pair)))
        nodes, at = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)], at // 2
    return nodes[0], proof, claimed


def slow(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0], leaf(r))):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = [climb([leaf(r) for r in groups[name]], 0, "")[0] for name in names]
    out = []
    for i, name in enumerate(names):
        hashes = [leaf(r) for r in groups[name]]
        for at, row in enumerate(groups[name]):
            tampered = zlib.crc32(str(row[0]).encode()) % 7 == 0
            subroot, lower, claimed = climb(hashes, at, leaf(row, int(tampered)))
            root, upper, claimed = climb(subroots, i, claimed)
            out.append((row[0], hashes[at], subroot, root, sha("".join(lower + upper)), claimed, claimed == root))
    return sorted(out)


def check(spark, scratch, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(*r, "x", 1) for r in rows], schema + ", leaf string, tree int").write.parquet(f"{scratch}/documents.parquet")
    got = sorted(tuple(r) for r in merkle.tampered_documents(spark, scratch).collect())
    assert got == slow(rows)
    return got


def test_documents_of_all_kinds(spark, scratch):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a b", "", None, "é:1", "x" * 5000]), rng.choices(["en", "de", None, "", "a/1/0", "ü"], [60, 9, 9, 2, 1, 1])[0],
             rng.choice(["web", None]), rng.choice([None, 3, 7])) for i in rng.sample(range(10_000), 900)]
    got = check(spark, scratch, rows + rows[:3] + [(rows[0][0], "other", rows[0][2], None, 1)])
    assert 0 < sum(not r[-1] for r in got) < 200


def test_one_row_needs_no_siblings(spark, scratch):
    (row,) = check(spark, scratch, [(5, "alone", "en", "web", 5)])
    assert row[1] == row[2] == row[3] and row[4] == sha("")


def test_no_rows(spark, scratch):
    assert check(spark, scratch, []) == []
