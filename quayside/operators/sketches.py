"""Approximate aggregates for very large snapshots.

* distinct counts use HyperLogLog++ (``approx_count_distinct``);
* quantiles use Spark's mergeable quantile summaries (``percentile_approx``);
* heavy hitters use Spark's mergeable frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: Column | str, relative_error: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct non-null values, as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.approx_count_distinct(c, relative_error).cast("double")


def approx_quantiles(col: Column | str, probabilities: list[float], accuracy: int = 10_000) -> Column:
    """Approximate quantiles; rank error at most ``1 / accuracy`` of the row count."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, probabilities, accuracy)


def heavy_hitters(df: DataFrame, column: str, top: int = 100, tracked: int = 10_000) -> DataFrame:
    """The ``top`` most frequent values of ``column``: value, estimated count, and the exact total of non-null values.

    The sketch tracks ``tracked`` values; counts are off by at most ``4 * total / tracked``.
    """
    values = df.where(F.col(column).isNotNull())
    found = values.agg(F.expr(f"approx_top_k(`{column}`, {top}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return found.select(F.inline("top").alias("value", "count"), "total")
