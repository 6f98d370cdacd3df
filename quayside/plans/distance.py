"""What distance does to freight cost and delivery time.

Places come from the newest geolocation delivery: a zip prefix lies at the mean
of its points, and where it has none, its state's mean stands in.  Item lines are
reduced to one row per (order, seller) before they meet any place, so an order or
seller with a large share of the lines is combined where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.batches import latest_snapshot
from quayside.operators.joins import join_lookup

EARTH_RADIUS_KM = 6371
BAND_KM = 100


def mean_points(points: DataFrame, column: str, prefix: str) -> DataFrame:
    """The mean latitude and longitude of each value of ``column``, as ``<prefix>_lat`` and ``<prefix>_lng``."""
    return points.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(prefix)).agg(
        F.avg("geolocation_lat").alias(f"{prefix}_lat"), F.avg("geolocation_lng").alias(f"{prefix}_lng"))


def locate(rows: DataFrame, points: DataFrame, key: str, zip_prefix: str, state: str) -> DataFrame:
    """One row per ``key``: where it lies (``lat``, ``lng``), null if neither its zip prefix nor its state has a point.

    Of several rows with one key, each column's smallest value counts.
    """
    known = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(zip_prefix).alias("zip"), F.min(state).alias("state"))
    placed = join_lookup(known, mean_points(points, "geolocation_zip_code_prefix", "zip"), "zip")
    placed = join_lookup(placed, mean_points(points, "geolocation_state", "state"), "state")
    return placed.select(key, F.coalesce("zip_lat", "state_lat").alias("lat"), F.coalesce("zip_lng", "state_lng").alias("lng"))


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance over the Earth's surface between two points given in degrees."""
    across, along = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lng_b - lng_a) / 2)
    chord = across * across + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * along * along
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))  # least() would skip an unknown place


def freight_by_distance(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Item lines, mean freight and mean delivery days per 100 km between seller and customer.

    ``from_km`` is the lower end of the band, null where a place is unknown.
    Each table is read on its newest delivery.  Points outside the valid
    degrees are ignored.  Freight is averaged over lines that state one, days
    over lines whose order has both its purchase and its delivery time.
    """
    lines, bought, people, shops, points = (latest_snapshot(t)[0] for t in (items, orders, customers, sellers, geolocation))
    points = points.where("geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180")
    lines = lines.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count("freight_value").alias("priced"), F.sum("freight_value").alias("freight"))
    took = F.timestamp_diff("MICROSECOND", F.min("order_purchase_ts"), F.min("order_delivered_customer_date")) / 86_400_000_000
    bought = bought.where("order_id IS NOT NULL").groupBy("order_id").agg(F.min("customer_id").alias("customer_id"), took.alias("days"))
    buyers = locate(people, points, "customer_id", "customer_zip_code_prefix", "customer_state").withColumnsRenamed({"lat": "to_lat", "lng": "to_lng"})
    places = locate(shops, points, "seller_id", "seller_zip_code_prefix", "seller_state")
    routes = join_lookup(join_lookup(join_lookup(lines, bought, "order_id"), buyers, "customer_id"), places, "seller_id")
    band = F.floor(great_circle_km(F.col("lat"), F.col("lng"), F.col("to_lat"), F.col("to_lng")) / BAND_KM) * BAND_KM
    return routes.groupBy(band.cast("int").alias("from_km")).agg(
        F.sum("lines").alias("items_cnt"),
        F.try_divide(F.sum("freight").cast("double"), F.sum("priced")).alias("avg_freight"),
        F.try_divide(F.sum(F.col("days") * F.col("lines")), F.sum(F.when(F.col("days").isNotNull(), F.col("lines")))).alias("avg_delivery_days"))


FREIGHT_BY_DISTANCE_SQL = """
WITH g AS (SELECT * FROM geolocation WHERE ingest_date = (SELECT max(ingest_date) FROM geolocation)
           AND geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180),
z AS (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM g GROUP BY 1),
s AS (SELECT geolocation_state AS state, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM g GROUP BY 1),
people AS (SELECT 'customer' AS kind, customer_id AS id, min(customer_zip_code_prefix) AS zip, min(customer_state) AS state FROM customers
           WHERE ingest_date = (SELECT max(ingest_date) FROM customers) GROUP BY ALL
           UNION ALL SELECT 'seller', seller_id, min(seller_zip_code_prefix), min(seller_state) FROM sellers
           WHERE ingest_date = (SELECT max(ingest_date) FROM sellers) GROUP BY ALL),
p AS (SELECT kind, id, radians(coalesce(z.lat, s.lat)) AS lat, radians(coalesce(z.lng, s.lng)) AS lng
      FROM people LEFT JOIN z USING (zip) LEFT JOIN s ON s.state = people.state),
o AS (SELECT order_id, min(customer_id) AS customer_id, epoch_us(min(order_delivered_customer_date)) - epoch_us(min(order_purchase_ts)) AS took
      FROM shop_orders WHERE ingest_date = (SELECT max(ingest_date) FROM shop_orders) GROUP BY 1),
d AS (SELECT i.freight_value, o.took / 86400000000 AS days,
             sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lng - b.lng) AS c,
             6371 * acos(CASE WHEN c > 1 THEN 1 WHEN c < -1 THEN -1 ELSE c END) AS km
      FROM order_items i LEFT JOIN o ON o.order_id = i.order_id LEFT JOIN p a ON a.kind = 'customer' AND a.id = o.customer_id
      LEFT JOIN p b ON b.kind = 'seller' AND b.id = i.seller_id
      WHERE i.ingest_date = (SELECT max(ingest_date) FROM order_items))
SELECT (floor(km / 100) * 100)::INT AS from_km, count(*) AS items_cnt, avg(freight_value)::DOUBLE AS avg_freight, avg(days) AS avg_delivery_days
FROM d GROUP BY 1
"""
