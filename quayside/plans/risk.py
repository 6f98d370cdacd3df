"""How likely is an order to arrive after the date it was promised for.

A logistic regression, trained by Spark on past deliveries, over what the shop
knows when the order is placed: how many days it promised, where customer and
sellers are, and what was bought.  The split is by time, as in use: only orders
delivered before the scored period began are learned from.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.batches import latest_snapshot
from quayside.operators.joins import join_lookup

SCORED_DAYS = 180
FEATURES = ["promised", "promised_log", "no_promise", "lines", "sellers", "same_state", "price", "freight", "handling", "december"]


def known_at_purchase(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row of FEATURES per order of one batch; orders with a null or repeated id or no purchase time are left out."""
    once = orders.where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.first(c).alias(c) for c in ("customer_id", "order_purchase_ts", "order_estimated_delivery_date", "order_delivered_customer_date")])
    valid = once.where("n = 1 AND order_purchase_ts IS NOT NULL")
    customer_states = customers.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    seller_states = sellers.where("seller_id IS NOT NULL").groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    # lines are summed per order and seller state, so that only small rows meet their order
    lines = join_lookup(items.where("order_id IS NOT NULL"), seller_states, "seller_id").groupBy("order_id", "seller_state").agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct("seller_id").alias("sellers"), F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"), F.max("shipping_limit_date").alias("limit"))
    baskets = lines.groupBy("order_id").agg(
        F.sum("n").alias("lines"), F.sum("sellers").alias("sellers"), F.sum("price").alias("price"), F.sum("freight").alias("freight"),
        F.max("limit").alias("limit"), F.collect_set("seller_state").alias("states"))
    placed = valid.join(customer_states, "customer_id", "left").join(baskets, "order_id", "left")
    day = F.col("order_purchase_ts").cast("date")
    promised = F.datediff("order_estimated_delivery_date", day)
    values = {
        "promised": F.coalesce(promised, F.lit(0)),
        "promised_log": F.log1p(F.greatest(F.coalesce(promised, F.lit(0)), F.lit(0))),
        "no_promise": promised.isNull().cast("int"),
        "lines": F.coalesce("lines", F.lit(0)),
        "sellers": F.coalesce("sellers", F.lit(0)),
        "same_state": F.coalesce(F.array_contains("states", F.col("customer_state")), F.lit(False)).cast("int"),
        "price": F.log1p(F.greatest(F.coalesce("price", F.lit(0)), F.lit(0))),
        "freight": F.log1p(F.greatest(F.coalesce("freight", F.lit(0)), F.lit(0))),
        "handling": F.coalesce(F.datediff(F.col("limit"), day), F.lit(0)),
        "december": F.month(day).isin(11, 12).cast("int"),
    }
    late = F.col("order_delivered_customer_date").cast("date") > F.col("order_estimated_delivery_date")
    is_late = F.when(F.col("order_delivered_customer_date").isNotNull(), F.coalesce(late, F.lit(False)))
    return placed.select("order_id", "order_purchase_ts", "order_delivered_customer_date", is_late.alias("is_late"),
                         *[values[name].cast("double").alias(name) for name in FEATURES])


def late_delivery_risk(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Orders of the newest batch's last 180 days, open ones included, with their risk of arriving late.

    Returns order_id, is_late (null while undelivered) and late_risk, from 0 to
    1.  Without both late and punctual orders to learn from, every order gets
    the learned share of late ones, drawn towards one half if it rests on few.
    """
    (newest, day), (lines, _), (people, _), (shops, _) = (latest_snapshot(t) for t in (orders, items, customers, sellers))
    if day is None:
        return orders.sparkSession.createDataFrame([], "order_id string, is_late boolean, late_risk double")
    start = F.lit(str(day - timedelta(days=SCORED_DAYS))).cast("timestamp_ntz")
    known = known_at_purchase(newest, lines, people, shops)
    learned = known.where((F.col("order_purchase_ts") < start) & (F.col("order_delivered_customer_date") < start))
    scored = known.where(F.col("order_purchase_ts") >= start)
    count, late = learned.agg(F.count(F.lit(1)), F.count_if("is_late")).first()
    if not 0 < late < count:
        return scored.select("order_id", "is_late", F.lit((late + 1) / (count + 2)).alias("late_risk"))
    examples = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(learned)
    model = LogisticRegression(labelCol="late", regParam=0.001).fit(examples.select("features", F.col("is_late").cast("double").alias("late")))
    # a plain expression: it runs in generated code and ships nothing but the weights to the tasks
    odds = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return scored.select("order_id", "is_late", (1 / (1 + F.exp(-odds))).alias("late_risk"))
