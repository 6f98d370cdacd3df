"""Expected item sales of each product category in the coming weeks.

Sales of one category are few and noisy, those of the whole shop are steady.  So a
category's level is its mean weekly sales over up to two years, where a week
counts half as much as one 26 weeks later, and growth is the trend of all
categories together.  The same forecast made eight weeks earlier stands beside
what was sold since, which shows how far to trust it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.batches import latest_snapshot
from quayside.operators.joins import join_lookup
from quayside.session import checkpoint_root

WEEKS = 8
LEARNED_WEEKS = 104
HALF_LIFE = 26
GROWTH_LIMITS = (0.5, 2.0)


def weekly_sales(orders: DataFrame, items: DataFrame, products: DataFrame, day: date) -> DataFrame:
    """Item lines per category and week before ``day``; week 0 is the last one.

    A line is dated by its order's earliest purchase time; lines without a date
    are left out.  Products without a category count as 'unknown'.
    """
    bought = orders.where("order_id IS NOT NULL").groupBy("order_id").agg(F.min("order_purchase_ts").cast("date").alias("day"))
    lines = items.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    categories = products.where("product_id IS NOT NULL").groupBy("product_id").agg(F.min("product_category_name").alias("category"))
    age = F.datediff(F.lit(str(day)).cast("date"), F.col("day"))
    dated = join_lookup(lines, bought, "order_id", "inner").where(age > 0).withColumn("week", F.floor((age - 1) / 7).cast("int"))
    named = join_lookup(dated, categories, "product_id").withColumn("category", F.coalesce("category", F.lit("unknown")))
    return named.groupBy("category", "week").agg(F.sum("n").alias("n"))


def _weight(age: float) -> float:
    return 0.5 ** (age / HALF_LIFE)


def growth(totals: list[int]) -> float:
    """How the middle of the coming weeks compares with the weighted mean of the past ones, newest first, by their trend."""
    weights = [_weight(age) for age in range(len(totals))]
    whole = sum(weights)
    level = sum(w * n for w, n in zip(weights, totals)) / whole if totals else 0
    centre = sum(w * -(age + 0.5) for age, w in enumerate(weights)) / whole if totals else 0
    spread = sum(w * (-(age + 0.5) - centre) ** 2 for age, w in enumerate(weights))
    if not level or not spread:
        return 1.0
    slope = sum(w * (-(age + 0.5) - centre) * (n - level) for age, (w, n) in enumerate(zip(weights, totals))) / spread
    return min(max(1 + slope * (WEEKS / 2 - centre) / level, GROWTH_LIMITS[0]), GROWTH_LIMITS[1])


def _forecast(weekly: DataFrame, totals: dict[int, int], first: int, start: date) -> DataFrame:
    """Eight weeks from ``start``, learned from the weeks numbered ``first`` and older."""
    learned = min(max(totals, default=-1) + 1 - first, LEARNED_WEEKS)
    recent = [totals.get(first + age, 0) for age in range(learned)]
    age = F.col("week") - first
    share = F.sum(F.when(age < LEARNED_WEEKS, F.col("n") * F.pow(F.lit(0.5), age / HALF_LIFE)).otherwise(0.0))
    scale = growth(recent) / max(sum(_weight(a) for a in range(learned)), 1.0)
    levels = weekly.where(age >= 0).groupBy("category").agg((share * scale).alias("forecast"))
    weeks = levels.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(WEEKS - 1))))
    return weeks.select("category", F.date_add(F.lit(str(start)).cast("date"), F.col("ahead") * 7).alias("week_start"), "forecast",
                        (first - 1 - F.col("ahead")).alias("week"))


def sales_forecast(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Expected weekly item sales per category: eight weeks from the newest orders delivery, and the eight before it as a trial.

    Returns category, week_start, forecast and items_cnt, the lines really sold
    (null in the future).  Either half learns only from sales before it begins
    and lists the categories sold by then.
    """
    (newest, day), (lines, _), (goods, _) = (latest_snapshot(t) for t in (orders, items, products))
    spark = orders.sparkSession
    if day is None:
        return spark.createDataFrame([], "category string, week_start date, forecast double, items_cnt bigint")
    checkpoint_root(spark)
    weekly = weekly_sales(newest, lines, goods, day).checkpoint(eager=True)
    # one number a week
    totals = {r.week: r.n for r in weekly.groupBy("week").agg(F.sum("n").alias("n")).collect()}
    trial = _forecast(weekly, totals, WEEKS, day - timedelta(weeks=WEEKS)).join(weekly, ["category", "week"], "left")
    trial = trial.select("category", "week_start", "forecast", F.coalesce("n", F.lit(0)).cast("long").alias("items_cnt"))
    ahead = _forecast(weekly, totals, 0, day).select("category", "week_start", "forecast", F.lit(None).cast("long").alias("items_cnt"))
    return trial.union(ahead)
