"""One day of the warehouse: land, stage, rebuild CORE, write the marts.

Every step replaces what it writes (a date of a staging table, a whole CORE
or mart table), so running a day twice, or running it again after a stop at
any point, leaves the same tables.  A rejected delivery keeps the earlier
staged state and the rebuild still runs on what is staged.

Warehouse layout under ``warehouse``: ``raw/``, ``stg/``, ``core/``, ``mart/``.
"""

from __future__ import annotations

from dataclasses import dataclass
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quayside import fs
from quayside.functions.timing import LoadClock, load_clock
from quayside.plans import marts
from quayside.plans.parallel import run_all
from quayside.plans.core import FACT_SCHEMA, CoreResult, dimension_schema, ensure_core_tables, rebuild_core
from quayside.plans.staging import StageOutcome, read_staged, stage_all, staged_dates
from quayside.sinks.tables import read_table, truncate_reload
from quayside.sources.landing import land_batch_outcomes
from quayside.specs import DIM_CUSTOMERS, DIM_PRODUCT, DIM_PRODUCTS, DIM_SELLER, STAGED

TABLES_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_cnt", T.LongType()),
])

CORE_SCHEMAS = {
    DIM_PRODUCT.name: dimension_schema(DIM_PRODUCT),
    DIM_SELLER.name: dimension_schema(DIM_SELLER),
    DIM_CUSTOMERS.name: dimension_schema(DIM_CUSTOMERS),
    DIM_PRODUCTS.name: dimension_schema(DIM_PRODUCTS),
    "fact_orders": FACT_SCHEMA,
}

log = logging.getLogger(__name__)


@dataclass
class DayResult:
    """What one day did: files landed, staging outcomes, CORE rows and errors."""

    day: date
    landed: list[tuple]
    staged: list[StageOutcome]
    core: CoreResult

    @property
    def rejected(self) -> list[StageOutcome]:
        return [o for o in self.staged if o.status == "rejected"]


def layer_roots(warehouse: str) -> dict[str, str]:
    """Folders of the four layers under a warehouse root."""
    return {layer: fs.join(warehouse, layer) for layer in ("raw", "stg", "core", "mart")}


def staged_frames(spark: SparkSession, stg_root: str) -> dict[str, DataFrame]:
    """Every staging table, keyed by its name."""
    return {s.name: read_staged(spark, stg_root, s) for s in STAGED}


def all_staged_dates(spark: SparkSession, stg_root: str) -> dict[str, list[date]]:
    """Every staged date of each entity, from folder listings only."""
    return {spec.name: staged_dates(spark, stg_root, spec) for spec in STAGED}


def newest_staged_dates(spark: SparkSession, stg_root: str) -> dict[str, date | None]:
    """Newest staged date of each entity, from folder listings only."""
    return {name: max(dates, default=None) for name, dates in all_staged_dates(spark, stg_root).items()}


def build_marts(spark: SparkSession, staged: dict[str, DataFrame], core_root: str,
                days: dict[str, date | None] | None = None) -> dict[str, DataFrame]:
    """The four marts over the rebuilt fact and the newest staged batches (``days``, when known)."""
    fact = read_table(spark, fs.join(core_root, "fact_orders"), FACT_SCHEMA)
    days = days or {}
    return {
        "orders_trend": marts.orders_trend(fact),
        "top_products": marts.top_products(staged["order_items"], day=days.get("order_items")),
        "avg_basket": marts.avg_basket(fact),
        "revenue_by_category": marts.revenue_by_category(
            staged["order_items"], staged["products"], staged["product_category_name_translation"], days),
    }


def run_day(spark: SparkSession, source_dir: str, warehouse: str, day: date | str,
            clock: LoadClock | None = None, parallel: int = 8) -> DayResult:
    """Land ``source_dir`` as the delivery of ``day`` and rebuild everything downstream."""
    when = date.fromisoformat(str(day))
    roots = layer_roots(warehouse)
    clock = clock or load_clock()
    for layer in ("raw", "stg", "mart"):
        fs.mkdirs(spark, roots[layer])
    ensure_core_tables(spark, roots["core"])
    landed = land_batch_outcomes(spark, source_dir, roots["raw"], when)
    outcomes = stage_all(spark, roots["raw"], roots["stg"], STAGED, [when], resume=True, parallel=parallel)
    staged = staged_frames(spark, roots["stg"])
    days = newest_staged_dates(spark, roots["stg"])
    core = rebuild_core(spark, staged, roots["core"], clock, workers=parallel, days=days)
    marts_written = run_all({name: (lambda n=name, f=frame: truncate_reload(spark, f, fs.join(roots["mart"], n)))
                             for name, frame in build_marts(spark, staged, roots["core"], days).items()}, parallel)
    failed = {n: e for n, e in marts_written.items() if isinstance(e, BaseException)}
    if failed:
        core.errors.update({f"mart.{n}": str(e) or type(e).__name__ for n, e in failed.items()})
    return DayResult(when, landed, outcomes, core)


def table_counts(spark: SparkSession, warehouse: str, workers: int = 4) -> DataFrame:
    """Rows of every staging, CORE and mart table of the warehouse (counted concurrently)."""
    roots = layer_roots(warehouse)
    tasks = {}
    for spec in STAGED:
        tasks[("stg", spec.name)] = (lambda s=spec: read_staged(spark, roots["stg"], s).count())
    for name, schema in CORE_SCHEMAS.items():
        path = fs.join(roots["core"], name)
        if fs.exists(spark, path):
            tasks[("core", name)] = (lambda p=path, sc=schema: read_table(spark, p, sc).count())
    for name in ("orders_trend", "top_products", "avg_basket", "revenue_by_category"):
        path = fs.join(roots["mart"], name)
        if fs.exists(spark, path):
            tasks[("mart", name)] = (lambda p=path: spark.read.parquet(p).count())
    counted = run_all(tasks, workers)
    for result in counted.values():
        if isinstance(result, BaseException):
            raise result
    return spark.createDataFrame([(layer, name, n) for (layer, name), n in counted.items()], TABLES_SCHEMA)


def daily_warehouse_run(spark: SparkSession, sources: dict[date, str], warehouse: str,
                        clock: LoadClock | None = None) -> DataFrame:
    """Run the given days in ascending order; returns the row count of every written table."""
    for day in sorted(sources):
        for name, error in sorted(run_day(spark, sources[day], warehouse, day, clock).core.errors.items()):
            log.warning("%s was not rebuilt on %s and keeps its earlier rows: %s", name, day, error)
    return table_counts(spark, warehouse)
