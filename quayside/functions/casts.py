"""Strict casts from delivered text to declared types.

A delivered field is text.  Null input stays null; non-null text must parse
completely into the declared type, otherwise the job fails with a
``QUAYSIDE_BAD_VALUE`` error naming the column.  Spark's own casts accept
some inputs a typed loader must refuse (``2020`` or ``2020-02-03 junk`` as a
date), so dates and timestamps are also checked for their shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BAD_VALUE = "QUAYSIDE_BAD_VALUE"

# Accepted text shapes for calendar values: a date, optionally followed by a
# time of day with optional fraction of a second.
DATE_SHAPE = r"^\s*\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?\s*$"
TIMESTAMP_SHAPE = DATE_SHAPE


def try_cast_text(raw: Column, dtype: T.DataType) -> Column:
    """Cast text to ``dtype``; null for text that does not fit the type."""
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        shape = TIMESTAMP_SHAPE if not isinstance(dtype, T.DateType) else DATE_SHAPE
        return F.when(raw.rlike(shape), F.trim(raw).try_cast(dtype))
    return raw.try_cast(dtype)


def invalid_text(raw: Column, dtype: T.DataType) -> Column:
    """True where non-null text does not parse into ``dtype``."""
    if isinstance(dtype, T.StringType):
        return F.lit(False)
    return raw.isNotNull() & try_cast_text(raw, dtype).isNull()


def strict_cast(raw: Column, dtype: T.DataType, name: str) -> Column:
    """Cast text to ``dtype``, failing the job on the first unparsable value."""
    if isinstance(dtype, T.StringType):
        return raw
    message = F.concat(F.lit(f"{BAD_VALUE}: column {name} cannot hold "), raw)
    return F.when(invalid_text(raw, dtype), F.raise_error(message)).otherwise(try_cast_text(raw, dtype)).cast(dtype)


def cast_columns(text: DataFrame, columns: list[tuple[str, T.DataType]], strict: bool = True) -> DataFrame:
    """Turn an all-text frame into declared types, in declared order.

    With ``strict`` a bad value fails the job; without it bad values become
    null (use :func:`count_invalid` to count them first).
    """
    if strict:
        return text.select(*[strict_cast(F.col(c), t, c).alias(c) for c, t in columns])
    return text.select(*[try_cast_text(F.col(c), t).cast(t).alias(c) for c, t in columns])


def count_invalid(text: DataFrame, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """One row: per column, how many non-null values fail to parse."""
    return text.agg(*[F.count_if(invalid_text(F.col(c), t)).alias(c) for c, t in columns])
