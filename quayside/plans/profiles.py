"""Profiles of delivered columns, to spot a broken export before it reaches a report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.specs import BATCH_COLUMN, STAGED


def _written(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss")
    return value.cast("string")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, column and delivery: rows, nulls, exact number of different values, least and greatest value.

    Values compare by type (text by its bytes) and are returned as text.  Counts
    and ranges need one aggregation without moving rows; for the distinct
    counts each task first reduces its values, so frequent ones cost little.
    """
    parts = []
    for name, table in tables.items():
        fields = [f for f in table.schema.fields if f.name != BATCH_COLUMN]
        profile = F.inline(F.array(*[F.struct(
            F.lit(f.name).alias("column_name"), (F.col("rows_cnt") - F.col(f"n_{i}")).alias("null_cnt"),
            _written(F.col(f"low_{i}"), f.dataType).alias("min_value"), _written(F.col(f"high_{i}"), f.dataType).alias("max_value"),
        ) for i, f in enumerate(fields)]))
        ranges = table.groupBy(BATCH_COLUMN).agg(F.count(F.lit(1)).alias("rows_cnt"), *[
            a for i, f in enumerate(fields)
            for a in (F.count(f.name).alias(f"n_{i}"), F.min(f.name).alias(f"low_{i}"), F.max(f.name).alias(f"high_{i}"))
        ]).select(BATCH_COLUMN, "rows_cnt", profile)
        values = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value")) for f in fields]))
        distinct = table.select(BATCH_COLUMN, values.alias("v")).select(BATCH_COLUMN, "v.*").where("value IS NOT NULL").distinct().groupBy(
            BATCH_COLUMN, "column_name").agg(F.count(F.lit(1)).alias("distinct_cnt"))
        parts.append(ranges.join(distinct, [BATCH_COLUMN, "column_name"], "left").select(
            F.lit(name).alias("table_name"), "column_name", F.col(BATCH_COLUMN).alias("ingest_date"), "rows_cnt", "null_cnt",
            F.coalesce("distinct_cnt", F.lit(0)).cast("long").alias("distinct_cnt"), "min_value", "max_value"))
    return reduce(DataFrame.unionAll, parts)


def _value_sql(column: str, kind: T.DataType, pick: str) -> str:
    value = f"{pick}({column})"
    return f"strftime({value}, '%Y-%m-%d %H:%M:%S')" if isinstance(kind, T.TimestampNTZType) else f"{value}::VARCHAR"


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.delivered}' AS table_name, '{c}' AS column_name, ingest_date, count(*) AS rows_cnt, count(*) - count({c}) AS null_cnt, "
    f"count(DISTINCT {c}) AS distinct_cnt, {_value_sql(c, t, 'min')} AS min_value, {_value_sql(c, t, 'max')} AS max_value "
    f"FROM {s.delivered} GROUP BY ingest_date" for s in STAGED for c, t in s.columns)
