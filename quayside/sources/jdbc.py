"""Parallel JDBC reads of staged tables.

Spark reads a JDBC table with one query per partition.  Numeric columns can
be split with ``partitionColumn`` and bounds; text keys such as hexadecimal
ids are split with one predicate per key range.  Ranges are built so that
every row (nulls included) falls in exactly one predicate, whatever the data.
Timestamps without zone are read as ``timestamp_ntz`` so the session time
zone never shifts their wall-clock values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def range_predicates(column: str, boundaries: list[str]) -> list[str]:
    """Predicates covering every value of ``column`` exactly once.

    ``boundaries`` are sorted split points; values below the first, between
    consecutive points and from the last upwards each get one predicate, and
    nulls get their own.
    """
    points = sorted(set(boundaries))
    quoted = [p.replace("'", "''") for p in points]
    if not quoted:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    preds = [f"{column} < '{quoted[0]}'"]
    for lo, hi in zip(quoted, quoted[1:]):
        preds.append(f"{column} >= '{lo}' AND {column} < '{hi}'")
    preds.append(f"{column} >= '{quoted[-1]}'")
    preds.append(f"{column} IS NULL")
    return preds


def hex_boundaries(parts: int) -> list[str]:
    """Split points that cut lower-case hexadecimal ids into about ``parts`` ranges."""
    digits = 2
    while 16 ** digits < parts:
        digits += 1
    return [f"{round(i * 16 ** digits / parts):0{digits}x}" for i in range(1, max(1, parts))]


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              predicates: list[str] | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` over JDBC, in parallel when predicates or a numeric split are given."""
    props = {"fetchsize": str(fetch_size), "preferTimestampNTZ": "true"}
    props.update(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions or 1)))
    return reader.load()


def read_staged_jdbc(spark: SparkSession, url: str, table: str, user: str | None = None,
                     password: str | None = None, key: str = "order_id", parts: int = 8,
                     driver: str | None = None) -> DataFrame:
    """Read a staged table keyed by lower-case hexadecimal ids in ``parts`` parallel ranges.

    Each row lands in exactly one range (null keys in their own), so the
    split never changes the rows; timestamps keep their wall-clock values.
    """
    props: dict[str, str] = {}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver:
        props["driver"] = driver
    return read_jdbc(spark, url, table, props, predicates=range_predicates(key, hex_boundaries(parts)))
