"""Quality scores separate good from bad held-out texts."""

import os
import random

from quayside.llm import quality


def test_held_out_accuracy(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.document_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50
    assert sum(r.predicted == r.quality for r in rows) >= 0.9 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    rng = random.Random(4)
    good = [" ".join(rng.choices(["the", "river", "runs", "along", "old", "walls"], k=40)) for _ in range(40)]
    bad = [" ".join(rng.choices(["BUY!!", "NOW!!", "$$$", "WIN!!"], k=40)) for _ in range(40)]
    texts = [*good, *bad, None, "", "x" * 3_000_000]
    docs = spark.createDataFrame([(i, t, 5.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(0, 80, 2)] + [(81, None), (999, 1)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert len(got) == len(texts) and min(got[i] for i in range(40)) > 0.5 > max(got[i] for i in range(40, 80))
    no_labels = quality.train(docs, labels.limit(0))
    assert {r.score for r in quality.score(docs, no_labels).collect()} == {1.0}
    assert quality.score(docs.limit(0), no_labels).count() == 0
