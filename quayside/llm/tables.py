"""Shared steps of the corpus jobs: reading tables, cutting lineage, batches of texts."""

from __future__ import annotations

import gc
import time
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import fs
from quayside.session import checkpoint_root

# Hashes of eight bytes in one broadcast; with their index they take less than 100 MB.
BROADCAST_ROWS = 2_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, pause: float = 0) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it from there.

    Later jobs neither recompute it nor depend on any single executor.  The
    result also carries no partitioning, so a join on it shuffles both sides
    and adaptive execution can split a hot key.

    Finished files are freed, unless that was done less than ``pause`` seconds
    ago.  Jobs of many short steps need a pause: a driver that spends much of its
    time on collecting garbage lets its heap grow to the limit.
    """
    checkpoint_root(df.sparkSession)
    written = df.checkpoint(eager=True)
    if time.monotonic() - _last_freed >= pause:
        free_finished(df.sparkSession)
    return written


_last_freed = float("-inf")


def free_finished(spark: SparkSession) -> None:
    """Keep the disk free for the next step.

    Spark deletes the files of shuffles and checkpoints that nothing refers to
    when the driver collects its garbage; this asks for it.
    """
    global _last_freed
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    _last_freed = time.monotonic()


@contextmanager
def stored(df: DataFrame) -> Iterator[DataFrame]:
    """Keep a large frame compressed in the shared checkpoint folder for as long as the block runs.

    Checkpoints are not compressed, and stay until the driver notices that they
    are no longer needed.  Results made in the block must be materialized there.
    """
    spark = df.sparkSession
    path = fs.join(checkpoint_root(spark), f"stored-{fs.new_token()}")
    try:
        df.write.parquet(path, compression="zstd")
        free_finished(spark)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs.delete_own(spark, path)


def join_known(rows: DataFrame, known: DataFrame, column: str, most: int = BROADCAST_ROWS) -> DataFrame:
    """Rows whose ``column``, a 64-bit hash, is in ``known``, a stored frame of distinct hashes; the rows are not shuffled.

    The hashes are broadcast, at most about ``most`` at a time; where there are
    more, the rows are read once for each part.
    """
    parts = max(1, -(-known.count() // most))
    dealt = [known.where(F.pmod(F.hash(column), F.lit(parts)) == part) if parts > 1 else known for part in range(parts)]
    return reduce(DataFrame.union, [rows.join(F.broadcast(part), column, "left_semi") for part in dealt])


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``limit`` characters of ``text`` (one row at least)."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        start = size = 0
        for row, length in enumerate(pa.compute.binary_length(column).to_pylist()):
            if size and size + (length or 0) > limit:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length or 0
        if start < batch.num_rows:
            yield batch.slice(start)
