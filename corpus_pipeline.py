"""Prepare a text corpus for training: filter, deduplicate, decontaminate, tokenize.

Each stage takes (spark, documents, folder of the tables) and returns the
documents it keeps; the last one returns them as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import bpe, decontamination, line_dedup, quality, simhash_dedup
from quayside.llm.tables import materialize, read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones among them, rejects."""
    scorer = quality.train(docs, read_table(spark, folder, "labels"))
    return quality.score(docs, scorer).where(F.col("score") >= quality.ACCEPTED).drop("score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that an earlier document or line has; documents stay, with what is left of them."""
    out = line_dedup.remove_repeated_lines(docs).drop("n_lines_removed")
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near duplicates."""
    groups = simhash_dedup.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark text."""
    found = decontamination.contamination(docs, read_table(spark, folder, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again."""
    vocabulary = bpe.load_vocabulary(spark)
    decoded = bpe.decode(bpe.encode(docs.select("doc_id", "text"), vocabulary), vocabulary)
    intact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), intact.alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_near_duplicate),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
