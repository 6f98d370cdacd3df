"""Staging loads: RAW CSV deliveries into typed, date-partitioned tables.

One generic loader serves every entity, driven by its :class:`TableSpec`.
For one (entity, date) delivery it

1. reads the files once, binding fields by position and casting every field
   strictly (a malformed line or unparsable value fails the write);
2. writes the typed rows aside, counting them in the same pass;
3. checks the staging key (business key within the date) for null parts and
   repeats on the written Parquet, reading only the key columns;
4. swaps the new date folder in, keeping the previous one whole when any step
   fails, and records the outcome in a small load log.

A rejected date writes nothing and keeps its earlier rows.  Runs are
restartable: outcomes are logged per delivery with a fingerprint of its files,
so a rerun skips deliveries already handled and reloads changed ones; every
write is a replacement, so repeating a step never duplicates rows.
"""

from __future__ import annotations

import json
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside import fs
from quayside.operators.quality import KeyViolation, multiset_differences
from quayside.plans.parallel import run_all
from quayside.session import checkpoint_root
from quayside.sinks.tables import partition_dir, read_table, replace_by_date
from quayside.sources.csv_strict import read_csv_strict, read_csv_text
from quayside.sources.raw import Delivery, MissingDelivery, delivered_dates, find_delivery, has_one_line_records
from quayside.specs import BATCH_COLUMN, ORDERS, STAGED, TableSpec

log = logging.getLogger(__name__)

LOAD_LOG = "_load_log"

# Error markers of bad input, as opposed to failures of the cluster itself.
DATA_ERROR_MARKERS = (
    "QUAYSIDE_BAD_VALUE",
    "QUAYSIDE_OVERFLOW",
    "MALFORMED_RECORD",
    "Malformed records are detected",
    "CAST_INVALID_INPUT",
    "NUMERIC_VALUE_OUT_OF_RANGE",
    "CAST_OVERFLOW",
)

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("ingest_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_cnt", T.LongType()),
])


@dataclass(frozen=True)
class StageOutcome:
    """The result of loading one delivery: accepted or rejected, its rows, and why when rejected."""

    table_name: str
    ingest_date: date
    status: str
    rows_cnt: int
    reason: str = ""

    def as_row(self) -> tuple:
        return (self.table_name, self.ingest_date, self.status, self.rows_cnt)


def is_data_error(error: BaseException) -> bool:
    """True when a failure comes from the delivered data rather than from the cluster."""
    text = str(error)
    return any(m in text for m in DATA_ERROR_MARKERS)


def data_error_reason(error: BaseException) -> str:
    """The line of an error that says what was wrong with the data."""
    lines = [line.strip() for line in str(error).splitlines() if line.strip()]
    marked = [line for line in lines if any(m in line for m in DATA_ERROR_MARKERS)]
    return (marked or lines or ["bad value"])[0]


def table_root(stg_root: str, spec: TableSpec) -> str:
    """Folder of one staging table."""
    return fs.join(stg_root, spec.name)


def ensure_tables(spark: SparkSession, stg_root: str, specs: tuple[TableSpec, ...] = STAGED,
                  database: str | None = None) -> None:
    """Create missing staging table folders; optionally register them in a catalog database.

    Safe to repeat.  With ``database`` each table is registered as
    ``<database>.<name>``, a Parquet table partitioned by ``ingest_date`` over
    its folder.
    """
    for spec in specs:
        fs.mkdirs(spark, table_root(stg_root, spec))
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for spec in specs:
            cols = ", ".join(f"`{c}` {t.simpleString()}" for c, t in spec.columns)
            location = fs.qualify(spark, table_root(stg_root, spec))
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {database}.{spec.name} ({cols}, {BATCH_COLUMN} date) "
                f"USING parquet PARTITIONED BY ({BATCH_COLUMN}) LOCATION '{location}'")


def refresh_catalog(spark: SparkSession, database: str, spec: TableSpec, stg_root: str) -> None:
    """Make a registered table see dates added on disk and forget dates that were emptied.

    Catalogs that track partitions learn new date folders by recovering
    partitions and drop the ones whose folder is gone; otherwise a refresh
    re-lists the folder.
    """
    name = f"{database}.{spec.name}"
    try:
        listed = {row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    except AnalysisException:
        listed = None
    if listed is not None:
        spark.catalog.recoverPartitions(name)
        on_disk = {str(d) for d in staged_dates(spark, stg_root, spec)}
        for day in sorted(listed - on_disk):
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({BATCH_COLUMN} = DATE'{day}')")
    spark.catalog.refreshTable(name)


def read_staged(spark: SparkSession, stg_root: str, spec: TableSpec) -> DataFrame:
    """The staging table of ``spec`` with its declared schema (empty when absent)."""
    return read_table(spark, table_root(stg_root, spec), spec.schema())


def staged_dates(spark: SparkSession, stg_root: str, spec: TableSpec) -> list[date]:
    """Dates present in a staging table, from its folder listing alone.

    A date folder exists only while it holds rows (an emptied date is
    retired), so the newest folder is the newest date with rows and no data
    file has to be opened to find it.
    """
    out = []
    for entry in fs.list_dir(spark, table_root(stg_root, spec)):
        if entry.is_dir and entry.name.startswith(f"{BATCH_COLUMN}="):
            out.append(date.fromisoformat(entry.name.split("=", 1)[1]))
    return sorted(out)


def register_staged_views(spark: SparkSession, stg_root: str, specs: tuple[TableSpec, ...] = STAGED,
                          prefix: str = "stg_") -> list[str]:
    """Register each staging table as a temporary view ``<prefix><name>`` for Spark SQL.

    Batch filters then read naturally with named parameters, e.g.
    ``spark.sql("SELECT count(*) FROM stg_orders WHERE ingest_date = :d", args={"d": day})``,
    and still prune to one date partition.
    """
    names = []
    for spec in specs:
        name = f"{prefix}{spec.name}"
        read_staged(spark, stg_root, spec).createOrReplaceTempView(name)
        names.append(name)
    return names


def _log_path(stg_root: str, spec: TableSpec, day: date) -> str:
    return fs.join(stg_root, LOAD_LOG, spec.name, f"{BATCH_COLUMN}={day}.json")


def _logged(spark: SparkSession, stg_root: str, delivery: Delivery) -> StageOutcome | None:
    text = fs.read_text(spark, _log_path(stg_root, delivery.spec, delivery.day))
    if not text:
        return None
    entry = json.loads(text)
    if entry.get("fingerprint") != delivery.fingerprint():
        return None
    outcome = StageOutcome(delivery.spec.name, delivery.day, entry["status"], int(entry["rows_cnt"]),
                           entry.get("reason", ""))
    if outcome.status == "accepted" and outcome.rows_cnt and not fs.exists(
            spark, partition_dir(table_root(stg_root, delivery.spec), delivery.day)):
        return None
    return outcome


def _record(spark: SparkSession, stg_root: str, delivery: Delivery, outcome: StageOutcome) -> None:
    entry = {"fingerprint": delivery.fingerprint(), "status": outcome.status,
             "rows_cnt": outcome.rows_cnt, "reason": outcome.reason}
    fs.write_text(spark, _log_path(stg_root, delivery.spec, delivery.day), json.dumps(entry))


def rejected_deliveries(spark: SparkSession, raw_root: str, stg_root: str, specs: tuple[TableSpec, ...] = STAGED) -> list[Delivery]:
    """Deliveries whose files, as they lie in RAW now, staging has rejected."""
    out = []
    for spec in specs:
        for day in delivered_dates(spark, raw_root, spec):
            delivery = find_delivery(spark, raw_root, spec, day)
            outcome = _logged(spark, stg_root, delivery) if delivery.files else None
            if outcome is not None and outcome.status == "rejected":
                out.append(delivery)
    return out


def count_records(spark: SparkSession, delivery: Delivery) -> int:
    """Data records of a delivery (header excluded), tolerant of malformed lines."""
    return read_csv_text(spark, delivery.paths, delivery.spec, mode="PERMISSIVE").count()


def stage_batch(spark: SparkSession, raw_root: str, stg_root: str, spec: TableSpec, day: date | str,
                resume: bool = True) -> StageOutcome:
    """Validate and load one delivery into its staging table."""
    delivery = find_delivery(spark, raw_root, spec, day)
    if not delivery.files:
        raise MissingDelivery(f"no {spec.file_name} delivered for {day}")
    if resume:
        done = _logged(spark, stg_root, delivery)
        if done is not None:
            return done
    typed = read_csv_strict(spark, delivery.paths, spec, writes_all=True, one_line_records=has_one_line_records(spark, raw_root, delivery))
    try:
        result = replace_by_date(spark, typed, table_root(stg_root, spec), delivery.day,
                                 schema=spec.schema(), keys=spec.key)
        outcome = StageOutcome(spec.name, delivery.day, "accepted", result.rows)
    except KeyViolation as violation:
        rows = violation.rows if violation.rows is not None else count_records(spark, delivery)
        outcome = StageOutcome(spec.name, delivery.day, "rejected", rows, str(violation))
    except Exception as error:
        if not is_data_error(error):
            raise
        outcome = StageOutcome(spec.name, delivery.day, "rejected", count_records(spark, delivery),
                               data_error_reason(error))
    if outcome.status == "rejected":
        log.warning("rejected %s for %s: %s", spec.name, delivery.day, outcome.reason)
    _record(spark, stg_root, delivery, outcome)
    return outcome


def stage_entity(spark: SparkSession, raw_root: str, stg_root: str, spec: TableSpec,
                 dates: list[date] | None = None, resume: bool = True) -> list[StageOutcome]:
    """Stage every delivered date of one entity (or the given ones).

    Dates load side by side, each on its own: when one fails, the others are
    still staged before the failure is raised.  Outcomes come in date order.
    """
    fs.mkdirs(spark, table_root(stg_root, spec))
    wanted = sorted(dates) if dates is not None else delivered_dates(spark, raw_root, spec)
    found = [day for day in wanted if find_delivery(spark, raw_root, spec, day).files]
    outcomes = run_all({str(day): partial(stage_batch, spark, raw_root, stg_root, spec, day, resume) for day in found})
    for outcome in outcomes.values():
        if isinstance(outcome, BaseException):
            raise outcome
    return list(outcomes.values())


def stage_all(spark: SparkSession, raw_root: str, stg_root: str, specs: tuple[TableSpec, ...] = STAGED,
              dates: list[date] | None = None, resume: bool = True, parallel: int = 8) -> list[StageOutcome]:
    """Stage several entities; entities and their dates run concurrently."""
    ensure_tables(spark, stg_root, specs)
    workers = max(1, min(parallel, len(specs)))
    if workers == 1:
        results = [stage_entity(spark, raw_root, stg_root, s, dates, resume) for s in specs]
    else:
        with ThreadPoolExecutor(max_workers=workers) as pool:
            futures = [pool.submit(stage_entity, spark, raw_root, stg_root, s, dates, resume) for s in specs]
            results = [f.result() for f in futures]
    return [o for outcomes in results for o in outcomes]


def outcomes_frame(spark: SparkSession, outcomes: list[StageOutcome]) -> DataFrame:
    """The load report (one row per delivery file handled) as a DataFrame."""
    return spark.createDataFrame([o.as_row() for o in outcomes], REPORT_SCHEMA)


def stage_all_batches(spark: SparkSession, raw_root: str, stg_root: str,
                      specs: tuple[TableSpec, ...] = STAGED, resume: bool = True, parallel: int = 8) -> DataFrame:
    """Stage all entities for every delivered date and report each file's outcome."""
    return outcomes_frame(spark, stage_all(spark, raw_root, stg_root, specs, None, resume, parallel))


def stage_table(spark: SparkSession, raw_root: str, stg_root: str, spec: TableSpec) -> DataFrame:
    """Stage every delivered date of one entity and return its staging table."""
    stage_entity(spark, raw_root, stg_root, spec)
    return read_staged(spark, stg_root, spec)


def check_idempotent(spark: SparkSession, raw_root: str, stg_root: str, spec: TableSpec = ORDERS) -> DataFrame:
    """Stage every date, then stage the same files again and compare each accepted date.

    The "before" state is checkpointed (to the cluster's checkpoint folder)
    before the reload starts, because the reload retires the files it read.
    Dates compare by row count and as multisets of rows.
    """
    first = stage_entity(spark, raw_root, stg_root, spec)
    accepted = [o.ingest_date for o in first if o.status == "accepted"]
    result_schema = "ingest_date date, rows_before bigint, rows_after bigint, is_same boolean"
    if not accepted:
        return spark.createDataFrame([], result_schema)
    in_dates = F.col(BATCH_COLUMN).isin([F.lit(str(d)).cast("date") for d in accepted])
    checkpoint_root(spark)
    before = read_staged(spark, stg_root, spec).where(in_dates).checkpoint(eager=True)
    stage_entity(spark, raw_root, stg_root, spec, accepted, resume=False)
    after = read_staged(spark, stg_root, spec).where(in_dates)
    days = spark.createDataFrame([(d,) for d in accepted], f"{BATCH_COLUMN} date")
    counts_before = before.groupBy(BATCH_COLUMN).agg(F.count(F.lit(1)).alias("rows_before"))
    counts_after = after.groupBy(BATCH_COLUMN).agg(F.count(F.lit(1)).alias("rows_after"))
    diffs = multiset_differences(before, after)
    joined = (days.join(counts_before, BATCH_COLUMN, "left").join(counts_after, BATCH_COLUMN, "left")
              .join(diffs, BATCH_COLUMN, "left"))
    rows_before = F.coalesce(F.col("rows_before"), F.lit(0)).cast("long")
    rows_after = F.coalesce(F.col("rows_after"), F.lit(0)).cast("long")
    same = (rows_before == rows_after) & F.coalesce(F.col("differing_rows") == 0, F.lit(True))
    return joined.select(F.col(BATCH_COLUMN).alias("ingest_date"), rows_before.alias("rows_before"),
                         rows_after.alias("rows_after"), same.alias("is_same"))

