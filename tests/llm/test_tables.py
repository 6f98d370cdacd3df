"""Large steps are kept compressed, and only for as long as they are needed."""

import weakref

import pytest

from quayside import fs
from quayside.llm import pii
from quayside.llm import suffix_dedup as suf
from quayside.llm.tables import stored
from quayside.session import checkpoint_root


def kept_folders(spark):
    return {f.path for f in fs.list_dir(spark, checkpoint_root(spark)) if f.name.startswith("stored-")}


def test_stored(spark):
    before = kept_folders(spark)
    rows = spark.range(50_000).selectExpr("id", "id % 7 = 0 as seventh", "'the same text in every row' as text")
    with stored(rows) as kept:
        (folder,) = kept_folders(spark) - before
        assert kept.dtypes == rows.dtypes and kept.exceptAll(rows).isEmpty() and kept.count() == 50_000
        assert sum(f.length for f in fs.list_dir(spark, folder)) < 500_000
    assert kept_folders(spark) == before
    with pytest.raises(ValueError), stored(rows):
        raise ValueError
    assert kept_folders(spark) == before


def test_candidates_are_stored_compressed(spark, monkeypatch):
    # Made-up addresses.
    docs = spark.createDataFrame([(i, f"write to user{i}@example.org or call me") for i in range(9)], "doc_id long, text string")
    columns = []
    monkeypatch.setattr(pii, "stored", lambda df: columns.append(df.columns) or stored(df))
    assert pii.find_personal_data(docs).count() == 9
    assert columns == [["value", "context", "pair", "n"]]


def test_finished_steps_are_released(spark, monkeypatch):
    steps, left = [], []
    materialize, free = suf.materialize, suf.free_finished

    def remembered(df):
        out = materialize(df)
        steps.append(weakref.ref(out))
        return out

    def counted(session):
        free(session)
        left.append([step().columns for step in steps if step() is not None])

    monkeypatch.setattr(suf, "materialize", remembered)
    monkeypatch.setattr(suf, "free_finished", counted)
    docs = spark.createDataFrame([(i, "0123456789" * 50 + str(i)) for i in range(3)], "doc_id long, text string")
    assert suf.remove_repeated_strings(docs).where("n_removed > 0").count() == 3
    assert len(steps) > 3 and left == [[["doc_id", "runs"]]]
