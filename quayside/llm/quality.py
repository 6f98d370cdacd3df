"""Text quality from compression with dictionaries of good and of bad text.

Two zstandard dictionaries are trained on labelled texts, one per class.  A text
that resembles a class compresses better with its dictionary; the difference of
the two sizes, over the text's length, is the main evidence.  A logistic model
fitted on labelled rows turns it, with the compression ratio and the length,
into a calibrated probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.tables import read_table, slices

DICTIONARY_BYTES = 64 * 1024
DICTIONARY_ROWS = 2_000
DICTIONARY_TEXT_CHARS = 20_000
FIT_ROWS = 20_000
ACCEPTED = 0.7
HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


def train_dictionary(texts: list[str]) -> bytes:
    """A zstandard dictionary of some texts; too few for training, they are the dictionary themselves."""
    samples = [t.encode("utf-8") for t in texts if t]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


def measure(texts: list[str | None], bad: bytes, good: bytes) -> np.ndarray:
    """Evidence for each whole text: size differences, compression ratio, length, and their products."""
    raw = [(t or "").encode("utf-8") for t in texts]
    size = [[len(c.compress(t)) for t in raw] for c in (
        zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False) for d in (bad, good))]
    with_bad, with_good = np.array(size, float).reshape(2, -1)
    length = np.array([max(1, len(t)) for t in raw], float)
    difference, relative = (with_bad - with_good) / length, (with_bad - with_good) / (with_bad + with_good)
    ratio, log = with_good / length, np.log(length)
    return np.column_stack([difference, relative, ratio, log, ratio ** 2, difference * log, ratio * log, relative * log, 1 / length])


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Coefficients of a logistic regression by Newton's method: means, scales, weights with the constant first."""
    mean, scale = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([np.ones(len(x)), (x - mean) / scale])
    weights = np.zeros(z.shape[1])
    ridge = penalty * np.eye(len(weights))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (y - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return np.concatenate([mean, scale, weights])


def predict(model: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Probabilities under a model of ``fit_logistic``."""
    k = x.shape[1]
    return 1 / (1 + np.exp(-np.clip(model[2 * k] + ((x - model[:k]) / model[k:2 * k]) @ model[2 * k + 1:], -30, 30)))


def _with_column(docs: DataFrame, text: str, name: str, kind: T.DataType, arrow: pa.DataType, work: Callable) -> DataFrame:
    """Add a column computed from lists of whole texts."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            values = pa.array(list(work(batch.column(text).to_pylist())), arrow)
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])

    return docs.mapInArrow(each, T.StructType([*docs.schema.fields, T.StructField(name, kind)]))


def train(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, dictionary_rows: int = DICTIONARY_ROWS) -> Callable[[list], np.ndarray]:
    """Learn a scorer of lists of texts from ``labels`` (doc_id, quality 0 or 1).

    At most ``dictionary_rows`` texts a class, of up to 20,000 characters each,
    go into the dictionaries, and at most ``rows`` labelled rows into the
    calibration; both are drawn by a hash of doc_id.  If the labels lack one of
    the classes, every text scores the share of good labels (1 without labels).
    """
    marked = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality")
    texts = docs.select("doc_id", "text").where("text is not null")
    chosen = marked.where("quality = 0").limit(dictionary_rows).union(marked.where("quality = 1").limit(dictionary_rows))
    sample = texts.where(F.length("text") <= DICTIONARY_TEXT_CHARS).join(chosen, "doc_id").orderBy("doc_id").select("quality", "text").collect()
    bad, good = ([r.text for r in sample if r.quality == q] for q in (0, 1))
    if not any(bad) or not any(good):
        share = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
        return lambda texts: np.full(len(texts), float(share))
    bad, good = train_dictionary(bad), train_dictionary(good)
    measured = _with_column(texts.join(marked.limit(rows), "doc_id"), "text", "evidence", T.ArrayType(T.DoubleType()),
                            pa.list_(pa.float64()), lambda t: measure(t, bad, good))
    known = measured.select("quality", "evidence").collect()
    model = fit_logistic(np.array([r.evidence for r in known]), np.array([r.quality for r in known], float))
    return lambda texts: predict(model, measure(texts, bad, good))


def score(docs: DataFrame, scorer: Callable[[list], np.ndarray], text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) for each whole text; null counts as empty."""
    return _with_column(docs.drop("score"), text, "score", T.DoubleType(), pa.float64(), scorer)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document by a model that has not seen the held-out quarter of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scorer = train(docs, read_table(spark, folder, "labels").where(f"not {HELD_OUT}"))
    return score(docs, scorer).select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score",
                                      (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
