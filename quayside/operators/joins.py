"""Joins that stay balanced when one key holds many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join rows to a lookup grouped by the text column ``key``, splitting the rows of a hot key.

    A lookup that was just grouped by the key lies dealt out by it already.  Spark
    then joins it in place and cannot divide a hot key among tasks.  A key computed
    anew makes Spark deal out both sides for the join, which adaptive execution
    splits where a key is hot.  Small lookups are still broadcast.
    """
    return rows.join(lookup.withColumn(key, F.concat(key, F.lit(""))), key, how)
