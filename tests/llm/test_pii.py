"""Spans equal a plain search with the documented patterns; contexts reveal further identifiers."""

import random
import re

from quayside.llm import pii

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def fits(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        odd = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
        return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(odd)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def slow(text):
    return sorted((m.start(), pii.KINDS.index(kind), m.end()) for kind, form in PLAIN.items() for m in re.finditer(form, text or "") if fits(kind, m[0]))


def test_against_plain_search(spark):
    rng = random.Random(12)
    # Made-up data: addresses and numbers invented for the test, some of them malformed.
    parts = ["a.b@c.de", "x@y", "@", "a@b.c_d@e.f", "1.2.3.4", "999.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (555) 555-0100", "+12", "+", "é👩", " ", "\n", "-", ".", "42", "4111111111111111", "007.08.255.0", "..", "+44 20 7946 0958 +1"]
    texts = [None, "", "7" * 100_000, "a" * 3_000 + "@", "1 " * 50_000, *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(400))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    got = {r.doc_id: [(s.start, s.order - 1, s.end) for s in r.spans if s.kind != "identifier"] for r in pii.find_personal_data(docs).collect()}
    assert got == {i: slow(t) for i, t in enumerate(texts)}
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_contexts_reveal_identifiers(spark):
    # Made-up contacts; the badge number has no known form.
    texts = [f"hello reach me at user{i}@example.com thanks" for i in range(8)] + ["hello reach me at badge-7731 thanks", "released in 2024 again"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "identifier"] for r in pii.find_personal_data(docs).collect()}
    assert {i: v for i, v in got.items() if v} == {8: ["badge-7731"]}


def test_seeds_without_digits_teach_contexts(spark):
    # Made-up contacts; neither names nor addresses hold a digit, and ordinary words stand behind the same words.
    texts = [f"{'x ' * (i % 3)}write to: {a}{b}@example.org\tsoon" for i, (a, b) in enumerate(zip("abcdefghijkl", "mnopqrstuvwx"))]
    texts += ["Please write to: jane_doe, or\n\n write to: jane_doe.", "jane_doe", "write to: us soon, call us, ask us", "the soon us", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "identifier"] for r in pii.find_personal_data(docs).collect()}
    assert {i: v for i, v in got.items() if v} == {12: ["jane_doe", "jane_doe"], 13: ["jane_doe"]}


def test_found_identifiers_teach_further_contexts(spark):
    # Made-up handles: four are known from mail contexts, a fifth only from the context that they and one address share.
    texts = [f"mail me at {c}@example.org" for c in "abcdefgh"] + [f"mail me at nick_{c}" for c in "abcd"]
    texts += [f"signed by nick_{c}" for c in "abcd"] + ["signed by z@example.org", "signed by nick_new"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id for r in pii.find_personal_data(docs).collect() if any(s.kind == "identifier" for s in r.spans)}
    assert got == {*range(8, 16), 17}


def test_candidates_are_not_shuffled_again(spark, monkeypatch):
    # Made-up handles behind the same words as addresses.
    texts = [f"mail me at {c}@example.org" for c in "abcdefgh"] + [f"mail me at nick_{c}" for c in "abcd"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    readers, materialize = [], pii.materialize

    def planned(df):
        above = ""
        for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines():
            if "Join" in line or "Aggregate" in line:
                above = line
            elif "Relation [value" in line:
                readers.append(above)
        return materialize(df)

    monkeypatch.setattr(pii, "materialize", planned)
    assert pii.find_personal_data(docs).count() == len(texts)
    assert len(readers) >= 1 + pii.ROUNDS
    assert all("Aggregate" in line or "LeftSemi" in line and "strategy=broadcast" in line for line in readers), readers
