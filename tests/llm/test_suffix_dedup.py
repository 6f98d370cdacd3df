"""Merged order and removed bytes equal plain sorting and a comparison of all strings."""

import random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm import suffix_dedup as suf
from quayside.llm.suffix_merge import common_prefix, front_code, merge_runs


@given(st.lists(st.sets(st.text("ab", max_size=7).map(str.encode)), max_size=9))
def test_merge(runs):
    got = list(merge_runs([front_code(sorted(r)) for r in runs]))
    assert [g[0] for g in got] == sorted(t for r in runs for t in r)
    assert [g[1] for g in got[1:]] == [common_prefix(a[0], b[0]) for a, b in zip(got, got[1:])]
    assert all(sorted(runs[run])[at] == text for text, _, run, at in got)


def slow(texts):
    counts, out = {}, {}
    each = [(t or "").encode() for t in texts]
    for text in each:
        for a in range(len(text) - 399):
            counts[text[a:a + 400]] = counts.get(text[a:a + 400], 0) + 1
    for i, text in enumerate(each):
        gone = bytearray(len(text))
        for a in range(len(text) - 399):
            if counts[text[a:a + 400]] > 1:
                gone[a:a + 400] = b"\1" * 400
        spans = sum(1 for k, g in enumerate(gone) if g and (not k or not gone[k - 1]))
        out[i] = (len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g))
    return out


def test_against_all_strings(spark, monkeypatch):
    rng = random.Random(8)
    make = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    base = [make(n) for n in (399, 400, 401, 600, 5000)]
    texts = [None, "", "x" * 399, *base, base[4], base[0], "ab" * 500, "z" * 1200, "y" * 400, "y" * 401]
    for _ in range(70):
        source = rng.choice(base)
        a = rng.randrange(len(source))
        texts.append(make(rng.randrange(900)) + source[a:a + rng.choice([380, 399, 400, 401, 500, 650, 2000])] + make(rng.randrange(300)))
    near = list(base[4])
    for _ in range(12):
        near[rng.randrange(len(near))] = "#"
        texts.append("".join(near))
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    monkeypatch.setattr(suf, "RANGE_ROWS", 100)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suf.remove_repeated_strings(docs).collect()}
    want = slow(texts)
    assert [i for i in want if got[i] != want[i]] == []
    assert suf.remove_repeated_strings(docs.limit(0)).count() == 0


def test_touching_runs_are_united():
    runs = [[(5, 1), (6, 1), (0, 2), (2, 1), (9, 4), (10, 1), (20, 1)], [(0, 3)], [(7, 1), (7, 1), (4, 2)]]
    rows = [{"doc_id": i, "runs": [{"start": s, "windows": w} for s, w in r]} for i, r in enumerate(runs)]
    kind = pa.struct([("start", pa.int64()), ("windows", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(kind))])
    batches = [pa.RecordBatch.from_pylist(rows, schema), pa.RecordBatch.from_pylist([], schema)]
    got = [[(r["start"], r["windows"]) for r in row["runs"]] for batch in suf._united(batches) for row in batch.to_pylist()]
    assert got == [[(0, 3), (5, 2), (9, 4), (20, 1)], [(0, 3)], [(4, 2), (7, 1)]]
