"""Remove passages of 50 words that already occur in an earlier document.

Hashing every run of words would be needless: runs are hashed only at positions
that belong to a difference cover modulo 31.  Whatever their positions in their
documents, two equal runs of 50 words have a common offset at which both hold
such a position, hence a common anchor of 20 words.  Documents are searched
further only around anchors that occur elsewhere: there every run of 50 words is
looked up, and a word goes if it lies in a run that an earlier document has.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.repeats import covered, each_text, packed_texts, run_hashes
from quayside.llm.tables import materialize, read_table

WINDOW = 50
PERIOD = 31
# Every difference modulo 31 occurs between two of these.
COVER = np.array([1, 5, 11, 24, 25, 27])
ANCHOR = WINDOW - PERIOD + 1


def _words(text: str) -> bytes:
    return b" ".join(text.encode("utf-8").split())


def _units(body: bytes) -> np.ndarray:
    found = body.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))


def _anchors(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the cover and the hashes of the anchors there."""
    hashes = run_hashes(units, ANCHOR)
    at = (np.arange(0, len(hashes) + PERIOD, PERIOD)[:, None] + COVER).ravel()
    at = at[at < len(hashes)]
    return at, hashes[at]


def _anchor_rows(row: dict) -> list[tuple]:
    found = np.unique(_anchors(_units(row["body"]))[1])
    return [(found, np.full(len(found), row["doc_id"]))]


def _window_rows(row: dict) -> list[tuple]:
    units = _units(row["body"])
    windows = run_hashes(units, WINDOW)
    at, anchors = _anchors(units)
    near = np.zeros(len(windows) + PERIOD, bool)
    shared = at[np.isin(anchors, np.array(row["anchors"], np.int64).view(np.uint64))]
    near[np.maximum(shared[:, None] - np.arange(PERIOD), 0).ravel()] = True
    found = np.unique(windows[near[:len(windows)]])
    return [(found, np.full(len(found), row["doc_id"]))]


def _kept_rows(row: dict) -> list[tuple]:
    found = row["body"].split()
    if row["copies"] is None:
        gone = np.full(len(found), len(found) >= WINDOW)
    elif row["windows"]:
        known = np.array(row["windows"], np.int64).view(np.uint64)
        gone = covered(np.isin(run_hashes(_units(row["body"]), WINDOW), known), WINDOW, len(found))
    else:
        gone = np.zeros(len(found), bool)
    kept = " ".join(w.decode("utf-8") for w, g in zip(found, gone.tolist()) if not g)
    return [([row["doc_id"]], [len(found)], [int(gone.sum())], [kept])]


def _sets(rows: DataFrame, known: DataFrame, column: str, name: str) -> DataFrame:
    """Per document, those of its hashes that ``known`` lists; a document has no more than words."""
    return materialize(rows.join(known, column).groupBy("doc_id").agg(F.collect_list(column).alias(name)))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents without passages that a smaller doc_id already has: doc_id, n_words, n_removed, kept.

    Words are separated by ASCII white space and compared unchanged; ``kept`` has
    the remaining ones joined by single spaces.  Null and empty texts have no
    words.  Windows are judged on the input, not on what is left.
    """
    texts = packed_texts(docs, _words)
    first = texts.where("copies is not null").select("doc_id", "body")
    anchors = each_text(first, _anchor_rows, "anchor long, doc_id long")
    shared = materialize(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"))
    near = first.join(_sets(anchors, shared, "anchor", "anchors"), "doc_id")
    windows = materialize(each_text(near, _window_rows, "window long, doc_id long"))
    earliest = materialize(windows.groupBy("window").agg(F.min("doc_id").alias("earliest"), F.count("*").alias("n"))
                           .where("n > 1").select("window", "earliest"))
    repeated = materialize(windows.join(earliest, "window").where("doc_id > earliest")
                           .groupBy("doc_id").agg(F.collect_list("window").alias("windows")))
    return each_text(texts.join(repeated, "doc_id", "left"), _kept_rows, "doc_id long, n_words long, n_removed long, kept string")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document, with a digest of what is kept."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
