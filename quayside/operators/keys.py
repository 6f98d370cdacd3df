"""Dense surrogate keys 1..N without a single-partition bottleneck.

A global ``row_number()`` moves every row into one task.  Instead rows are
hashed on the business key into ``buckets``; a window numbers rows inside
each bucket (one parallel shuffle), a tiny aggregate counts rows per bucket,
and a running sum over those counts gives each bucket its offset.  The
offsets table has exactly one row per bucket, so broadcasting it is bounded
by the bucket count, not by the data.  Because buckets depend only on the
key, the numbering is deterministic for the same input and needs no
materialization between the counting and the numbering pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def surrogate_key(rows: DataFrame, business_key: list[str], name: str, buckets: int) -> DataFrame:
    """Add ``name`` numbering the rows 1..N, ordered by business key within hash buckets.

    The business key should be unique (check it first); ties are broken by
    all columns so the numbering is still a permutation of 1..N.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in business_key]), F.lit(buckets))
    tagged = rows.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    order = [F.col(c).asc_nulls_last() for c in business_key]
    order += [F.col(c).asc_nulls_last() for c in rows.columns if c not in business_key]
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    numbered = tagged.withColumn("_local", local)
    joined = numbered.join(F.broadcast(offsets), "_bucket")
    key = (F.col("_offset") + F.col("_local")).cast("long").alias(name)
    return joined.select(key, *rows.columns)
