"""Read already parsed snapshot tables.

A folder of delivered snapshots holds one Parquet dataset per entity, either
a file ``<name>.parquet`` or a folder ``<name>/`` (optionally partitioned by
``ingest_date``).  Every row carries the ``ingest_date`` of its delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside import fs


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    candidate = fs.join(folder, f"{name}.parquet")
    if fs.exists(spark, candidate):
        return candidate
    return fs.join(folder, name)


def read_delivered(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The snapshot table ``name`` of ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(spark, folder, name))
