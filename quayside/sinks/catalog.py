"""Schema inspection of warehouse tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quayside.specs import BATCH_COLUMN

COLUMNS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("ordinal_position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
])


def column_rows(name: str, schema: T.StructType, batch_last: bool = True) -> list[tuple]:
    """(table, position, column, type) for each column in declared order."""
    fields = list(schema.fields)
    if batch_last and any(f.name == BATCH_COLUMN for f in fields):
        fields = [f for f in fields if f.name != BATCH_COLUMN] + [f for f in fields if f.name == BATCH_COLUMN]
    return [(name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]


def describe_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Columns and types of each table in declared order (schemas only; no rows are read)."""
    rows = reduce(list.__add__, [column_rows(n, df.schema) for n, df in tables.items()], [])
    return spark.createDataFrame(rows, COLUMNS_SCHEMA)
