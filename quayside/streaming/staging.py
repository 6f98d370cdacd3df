"""Stage deliveries continuously as their files land in RAW.

The stream watches the entity's date folders for new files (a listing only:
file contents are never loaded into the stream).  Each micro-batch names the
dates whose files arrived, and each date is staged by the batch loader with
the same validation and all-or-nothing write as a batch run, so an accepted
date lands whole and a rejected one is reported in the load log and leaves
earlier rows in place.  The checkpoint records which files were seen; a
micro-batch replayed after a restart stages the same dates again, which the
loader's replace-by-date write makes harmless.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside import fs
from quayside.plans.staging import StageOutcome, read_staged, stage_batch
from quayside.sources.raw import entity_root, is_delivery_file
from quayside.specs import TableSpec

_DATE_IN_PATH = r"/ingest_date=(\d{4}-\d{2}-\d{2})/([^/]+)$"

# Columns of Spark's binaryFile source; only path is selected, so contents are never read.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def stage_stream(spark: SparkSession, raw_root: str, stg_root: str, spec: TableSpec, checkpoint: str,
                 available_now: bool = True, outcomes: list[StageOutcome] | None = None,
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """Run the staging stream for one entity; returns the staging table.

    With ``available_now`` it stages every file present and stops (a restart
    resumes from the checkpoint); otherwise it keeps watching.
    """
    fs.mkdirs(spark, entity_root(raw_root, spec))
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", "*.csv")
             .option("maxFilesPerTrigger", max_files_per_trigger).load(fs.join(entity_root(raw_root, spec), "ingest_date=*")))
    arrived = files.select(
        F.regexp_extract("path", _DATE_IN_PATH, 1).alias("day"),
        F.regexp_extract("path", _DATE_IN_PATH, 2).alias("file"))

    def stage_arrivals(batch: DataFrame, epoch_id: int) -> None:
        names = batch.distinct().collect()
        days = sorted({r["day"] for r in names if r["day"] and is_delivery_file(spec, r["file"])})
        for day in days:
            outcome = stage_batch(spark, raw_root, stg_root, spec, date.fromisoformat(day))
            if outcomes is not None and outcome not in outcomes:
                outcomes.append(outcome)

    writer = arrived.writeStream.option("checkpointLocation", checkpoint).foreachBatch(stage_arrivals)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return read_staged(spark, stg_root, spec)
