"""Running counts over rows that arrive as a stream of files.

Counts are kept per group key in the streaming state store; progress (files
read) and state live in the checkpoint folder, so a restarted query neither
loses nor double counts rows.  No watermark is set: rows of an early date
that arrive late are still counted (state grows with the number of groups,
here delivery dates and statuses, not with rows).  Every micro-batch emits
the complete, small result, which replaces the output table whole, so a
replayed micro-batch writes the same table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.sinks.tables import read_table, truncate_reload


def running_counts(spark: SparkSession, source: str, schema: T.StructType, keys: list[str], count_name: str,
                   checkpoint: str, output: str, fmt: str = "parquet", max_files_per_trigger: int | None = None,
                   available_now: bool = True) -> DataFrame:
    """Count rows per ``keys`` over files appearing under ``source``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running and the caller manages the returned table's
    freshness.  A micro-batch takes all waiting files unless limited.  Returns the output table as last written.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.load(source)
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    out_schema = T.StructType([schema[k] for k in keys] + [T.StructField(count_name, T.LongType())])

    published = {"by_this_run": False}

    def publish(batch: DataFrame, epoch_id: int) -> None:
        # the copy replaced here is discarded only when this run wrote it
        truncate_reload(spark, batch.select(*keys, F.col(count_name).cast("long")), output, schema=out_schema,
                        discard_previous=published["by_this_run"])
        published["by_this_run"] = True

    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return read_table(spark, output, out_schema)


def rows_per_batch_stream(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str,
                          output: str, **options) -> DataFrame:
    """Running row counts per delivery date."""
    return running_counts(spark, source, schema, ["ingest_date"], "rows_cnt", checkpoint, output, **options)


def orders_by_status_stream(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str,
                            output: str, **options) -> DataFrame:
    """Running order counts per delivery date and status (exact text)."""
    return running_counts(spark, source, schema, ["ingest_date", "order_status"], "orders_cnt", checkpoint,
                          output, **options)
