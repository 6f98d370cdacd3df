"""Distances between sellers and customers, and what they do to freight."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from quayside.plans import distance
from quayside.specs import CUSTOMERS, GEOLOCATION, ORDER_ITEMS, ORDERS, SELLERS
from tests.helpers import assert_same_rows

D = date(2025, 12, 1)


def test_bands_by_hand(spark):
    def table(spec, rows):
        return spark.createDataFrame([(*r, D) for r in rows], spec.schema())

    bought, came = datetime(2025, 11, 1), datetime(2025, 11, 3, 12)
    orders = table(ORDERS, [("near", "c1", "s", bought, None, None, came, None), ("far", "c2", "s", bought, None, None, None, None),
                            ("lost", "c3", "s", came, None, None, bought, None), (None, "c1", "s", bought, None, None, came, None)])
    customers = table(CUSTOMERS, [("c1", "u", "01", "x", "SP"), ("c2", "u", "none", "x", "RJ"), ("c3", "u", None, "x", None)])
    sellers = table(SELLERS, [("s", None, "x", None), ("s", "01", "x", "SP")])  # repeated: each column's smallest value
    # one degree of longitude on the equator is 111.2 km
    points = table(GEOLOCATION, [("01", -1.0, 0.0, "x", "SP"), ("01", 1.0, 0.0, "x", "SP"), ("01", 91.0, 0.0, "x", "SP"), ("07", 0.0, 3.0, "x", "RJ"),
                                 ("07", None, 3.0, "x", "RJ"), ("none", 0.0, 181.0, "x", "RJ"), ("none", math.nan, 9.0, "x", "RJ")])
    items = table(ORDER_ITEMS, [(o, n, "p", "s", None, None, f and Decimal(f)) for o, n, f in [
        ("near", 1, "1.00"), ("near", 1, "1.00"), ("near", 2, None), ("far", 1, "9.00"), ("lost", 1, None), (None, 1, None), ("stray", 1, None)]])
    got = {r[0]: tuple(r)[1:] for r in distance.freight_by_distance(items, orders, customers, sellers, points).collect()}
    assert got == {0: (3, 1.0, 2.5), 300: (1, 9.0, None), None: (3, None, -2.5)}
    assert distance.freight_by_distance(items.limit(0), orders, customers, sellers, points).count() == 0


def test_great_circle(spark):
    from pyspark.sql import functions as F
    km = spark.range(1).select(distance.great_circle_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(180.0))).first()[0]
    assert km == pytest.approx(math.pi * distance.EARTH_RADIUS_KM)


def test_agrees_with_sql(spark, small_dir, duck_small):
    tables = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("order_items", "shop_orders", "customers", "sellers", "geolocation")]
    assert_same_rows(distance.freight_by_distance(*tables).collect(), duck_small.execute(distance.FREIGHT_BY_DISTANCE_SQL).fetchall())
