"""Table specifications of the marketplace warehouse.

Every entity is described once, as data: its staging table name, the RAW
folder and file name its deliveries arrive under, its columns in file order
with their Spark types, and its business key.  Loaders, quality checks and
reports are generic and are driven by these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

BATCH_COLUMN = "ingest_date"

MONEY = T.DecimalType(12, 2)


@dataclass(frozen=True)
class TableSpec:
    """One entity of the warehouse.

    name:       staging table name (``stg.<name>``)
    folder:     RAW folder that holds ``ingest_date=YYYY-MM-DD`` deliveries
    file_name:  file name of one delivery inside a date folder
    columns:    (column, Spark type) pairs in file order, without ``ingest_date``
    key:        business key; the staging key is this plus ``ingest_date``
    delivered:  name of the already parsed snapshot table of this entity
    label:      label used by the staging row-count report
    """

    name: str
    folder: str
    file_name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    delivered: str
    label: str
    staged: bool = True

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def file_stem(self) -> str:
        return self.file_name[: -len(".csv")] if self.file_name.endswith(".csv") else self.file_name

    def schema(self, with_batch: bool = True) -> T.StructType:
        fields = [T.StructField(c, t, True) for c, t in self.columns]
        if with_batch:
            fields.append(T.StructField(BATCH_COLUMN, T.DateType(), True))
        return T.StructType(fields)

    def text_schema(self) -> T.StructType:
        """All columns as strings, the shape in which CSV fields are first read."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c, _ in self.columns])


# File names of one delivery and the RAW folder each one lands in, as the
# marketplace's exports name them.
DELIVERY_FILES = {
    "olist_orders_dataset.csv": "orders",
    "olist_order_items_dataset.csv": "order_items",
    "olist_customers_dataset.csv": "customers",
    "olist_order_payments_dataset.csv": "payments",
    "olist_order_reviews_dataset.csv": "reviews",
    "olist_products_dataset.csv": "products",
    "olist_sellers_dataset.csv": "sellers",
    "olist_geolocation_dataset.csv": "geolocation",
    "product_category_name_translation.csv": "category_translation",
}

FILE_OF_FOLDER = {folder: file_name for file_name, folder in DELIVERY_FILES.items()}

# Labels of the staging row-count report, by staging table.
ROW_COUNT_LABELS = {
    "orders": "orders",
    "order_items": "order_items",
    "customers": "customers",
    "order_payments": "order_payments",
    "products": "products",
    "sellers": "sellers",
    "order_reviews": "reviews",
    "product_category_name_translation": "product_category_name_translation",
}

_S = T.StringType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_D = T.DateType()
_F = T.DoubleType()

ORDERS = TableSpec(
    name="orders",
    folder="orders",
    file_name=FILE_OF_FOLDER["orders"],
    columns=(
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        ("order_purchase_ts", _TS),
        ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS),
        ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _D),
    ),
    key=("order_id",),
    delivered="shop_orders",
    label=ROW_COUNT_LABELS["orders"],
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    folder="order_items",
    file_name=FILE_OF_FOLDER["order_items"],
    columns=(
        ("order_id", _S),
        ("order_item_id", _I),
        ("product_id", _S),
        ("seller_id", _S),
        ("shipping_limit_date", _TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    key=("order_id", "order_item_id"),
    delivered="order_items",
    label=ROW_COUNT_LABELS["order_items"],
)

ORDER_PAYMENTS = TableSpec(
    name="order_payments",
    folder="payments",
    file_name=FILE_OF_FOLDER["payments"],
    columns=(
        ("order_id", _S),
        ("payment_sequential", _I),
        ("payment_type", _S),
        ("payment_installments", _I),
        ("payment_value", MONEY),
    ),
    key=("order_id", "payment_sequential"),
    delivered="order_payments",
    label=ROW_COUNT_LABELS["order_payments"],
)

CUSTOMERS = TableSpec(
    name="customers",
    folder="customers",
    file_name=FILE_OF_FOLDER["customers"],
    columns=(
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _S),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
    key=("customer_id",),
    delivered="customers",
    label=ROW_COUNT_LABELS["customers"],
)

PRODUCTS = TableSpec(
    name="products",
    folder="products",
    file_name=FILE_OF_FOLDER["products"],
    columns=(
        ("product_id", _S),
        ("product_category_name", _S),
        ("product_name_lenght", _I),
        ("product_description_lenght", _I),
        ("product_photos_qty", _I),
        ("product_weight_g", _I),
        ("product_length_cm", _I),
        ("product_height_cm", _I),
        ("product_width_cm", _I),
    ),
    key=("product_id",),
    delivered="products",
    label=ROW_COUNT_LABELS["products"],
)

SELLERS = TableSpec(
    name="sellers",
    folder="sellers",
    file_name=FILE_OF_FOLDER["sellers"],
    columns=(
        ("seller_id", _S),
        ("seller_zip_code_prefix", _S),
        ("seller_city", _S),
        ("seller_state", _S),
    ),
    key=("seller_id",),
    delivered="sellers",
    label=ROW_COUNT_LABELS["sellers"],
)

CATEGORY_TRANSLATION = TableSpec(
    name="product_category_name_translation",
    folder="category_translation",
    file_name=FILE_OF_FOLDER["category_translation"],
    columns=(
        ("product_category_name", _S),
        ("product_category_name_english", _S),
    ),
    key=("product_category_name",),
    delivered="category_translation",
    label=ROW_COUNT_LABELS["product_category_name_translation"],
)

ORDER_REVIEWS = TableSpec(
    name="order_reviews",
    folder="reviews",
    file_name=FILE_OF_FOLDER["reviews"],
    columns=(
        ("review_id", _S),
        ("order_id", _S),
        ("review_score", _I),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _TS),
        ("review_answer_timestamp", _TS),
    ),
    key=("review_id", "order_id"),
    delivered="order_reviews",
    label=ROW_COUNT_LABELS["order_reviews"],
)

# Geolocation is landed with the other files but has no business key: a zip
# prefix has many points and exact repeats are normal.  Its staging table
# therefore checks types only.
GEOLOCATION = TableSpec(
    name="geolocation",
    folder="geolocation",
    file_name=FILE_OF_FOLDER["geolocation"],
    columns=(
        ("geolocation_zip_code_prefix", _S),
        ("geolocation_lat", _F),
        ("geolocation_lng", _F),
        ("geolocation_city", _S),
        ("geolocation_state", _S),
    ),
    key=(),
    delivered="geolocation",
    label="geolocation",
    staged=False,
)

# The eight entities with a staging table, in load order.
STAGED: tuple[TableSpec, ...] = (
    ORDERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    CUSTOMERS,
    PRODUCTS,
    SELLERS,
    CATEGORY_TRANSLATION,
    ORDER_REVIEWS,
)

# All nine files a delivery may contain.
LANDED: tuple[TableSpec, ...] = STAGED + (GEOLOCATION,)

BY_NAME: dict[str, TableSpec] = {s.name: s for s in LANDED}
BY_DELIVERED: dict[str, TableSpec] = {s.delivered: s for s in LANDED}
BY_FOLDER: dict[str, TableSpec] = {s.folder: s for s in LANDED}


@dataclass(frozen=True)
class Reference:
    """A child column that must point at a parent row of the same batch."""

    child: TableSpec
    child_column: str
    parent: TableSpec
    parent_column: str
    null_is_orphan: bool = True


# Parent-child references checked inside each delivery date.
REFERENCES: tuple[Reference, ...] = (
    Reference(ORDER_ITEMS, "order_id", ORDERS, "order_id"),
    Reference(ORDER_PAYMENTS, "order_id", ORDERS, "order_id"),
    Reference(ORDER_REVIEWS, "order_id", ORDERS, "order_id"),
    Reference(ORDERS, "customer_id", CUSTOMERS, "customer_id"),
    Reference(ORDER_ITEMS, "product_id", PRODUCTS, "product_id"),
    Reference(ORDER_ITEMS, "seller_id", SELLERS, "seller_id"),
    Reference(PRODUCTS, "product_category_name", CATEGORY_TRANSLATION, "product_category_name", null_is_orphan=False),
)


@dataclass(frozen=True)
class CoreTable:
    """A table of the CORE layer with its business key."""

    name: str
    key: tuple[str, ...]
    surrogate: str | None = None
    source: TableSpec | None = None
    columns: tuple[str, ...] = field(default_factory=tuple)


DIM_PRODUCT = CoreTable("dim_product", ("product_id",), "product_sk", PRODUCTS, tuple(PRODUCTS.column_names))
DIM_SELLER = CoreTable("dim_seller", ("seller_id",), "seller_sk", SELLERS, tuple(SELLERS.column_names))
DIM_CUSTOMERS = CoreTable(
    "dim_customers",
    ("customer_id",),
    None,
    CUSTOMERS,
    ("customer_id", "customer_unique_id", "customer_city", "customer_state"),
)
DIM_PRODUCTS = CoreTable("dim_products", ("product_id",), None, PRODUCTS, ("product_id", "product_category_name"))
