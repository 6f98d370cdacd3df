"""Find benchmark text in training documents by shared runs of words.

Every run of 13 words of a benchmark item (the whole item, if it is shorter) is
a window.  A hash of five of its words goes into a broadcast set, or into several
in turn if there are very many; documents are scanned with the same hash at every
position, and the few positions that hit are verified word by word.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import join_known, materialize, read_table

WINDOW_WORDS = 13
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, A-Z in lower case; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def _windows(rows: DataFrame) -> DataFrame:
    """One row for each window of ``span`` words of ``words``: its position from 0 and a hash of five of its words."""
    picked = ", ".join(f"words[position + (span - 1) * {k} div 4]" for k in range(5))
    places = rows.where("size(words) >= span").select("*", F.explode(F.expr("sequence(0, size(words) - span)")).alias("position"))
    return places.select("*", F.expr(f"xxhash64(span, {picked})").alias("hash"))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of all items: item_id, span (words), hash and window (an array of words)."""
    items = benchmark.select("item_id", words("text").alias("words")).where("size(words) > 0")
    each = _windows(items.withColumn("span", F.least(F.size("words"), F.lit(WINDOW_WORDS))))
    return each.select("item_id", "span", "hash", F.expr("slice(words, position + 1, span)").alias("window")).distinct()


def find_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Where windows occur in whole texts: doc_id, position, span and hash, once per place."""
    known = materialize(windows.select("span", "hash", "window").distinct())
    spans = [r.span for r in known.select("span").distinct().collect()]  # 13 values at most
    scanned = docs.select("doc_id", words("text").alias("words"))
    scanned = scanned.select("*", F.explode(F.array(*map(F.lit, spans)).cast("array<int>")).alias("span"))
    met = join_known(_windows(scanned), materialize(known.select("hash").distinct()), "hash")
    met = materialize(met.select("doc_id", "position", "span", "hash", F.expr("slice(words, position + 1, span)").alias("window")))
    return met.join(known, ["span", "hash", "window"]).select("doc_id", "position", "span", "window")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark text in every document: doc_id, n_words, n_hit, items (sorted ids), contaminated.

    ``n_hit`` counts the words inside any occurring window.  A document is
    contaminated if these are at least a twentieth of its words.  Null and empty
    texts have no words and are clean.
    """
    windows = materialize(benchmark_windows(benchmark))
    hits = materialize(find_hits(docs, windows))
    places = hits.select("doc_id", F.explode(F.expr("sequence(position, position + span - 1)")).alias("place"))
    covered = places.distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    items = hits.select("doc_id", "window").distinct().join(windows.select("item_id", "window"), "window")
    items = items.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    found = materialize(covered.join(items, "doc_id"))
    counted = docs.select("doc_id", F.size(words("text")).cast("long").alias("n_words")).join(found, "doc_id", "left")
    return counted.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                          F.coalesce("items", F.array().cast("array<string>")).alias("items")).withColumn(
        "contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text in every document, with a digest of the items found."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
