"""Source file mappings and expected schemas for the marketplace's nine source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.cleaning import select_by_name
from martwright.sinks.folders import replace_folder
from martwright.sinks.warehouse import Warehouse
from martwright.sources.deliveries import Feed
from martwright.sources.tables import table_path

# Allowlist of source file names, each mapped to its target table.
SHOP_FEED = Feed(
    {
        "shop_orders_dataset.csv": "SHOP_ORDERS",
        "shop_customers_dataset.csv": "SHOP_CUSTOMERS",
        "shop_order_items_dataset.csv": "SHOP_ORDER_ITEMS",
        "shop_order_payments_dataset.csv": "SHOP_ORDER_PAYMENTS",
        "shop_order_reviews_dataset.csv": "SHOP_ORDER_REVIEWS",
        "shop_products_dataset.csv": "SHOP_PRODUCTS",
        "shop_sellers_dataset.csv": "SHOP_SELLERS",
        "shop_geolocation_dataset.csv": "SHOP_GEOLOCATION",
        "product_category_name_translation.csv": "PRODUCT_CATEGORY_NAME_TRANSLATION",
    }
)

ORDER_STEP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)
ORDER_TIMESTAMP_COLUMNS = (*ORDER_STEP_COLUMNS, "order_estimated_delivery_date")
ORDER_COLUMNS = ("order_id", "customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS)
CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
)
REVIEW_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
)
PRODUCT_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

TABLE_COLUMNS = {
    "SHOP_ORDERS": ORDER_COLUMNS,
    "SHOP_CUSTOMERS": CUSTOMER_COLUMNS,
    "SHOP_ORDER_ITEMS": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "SHOP_ORDER_PAYMENTS": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "SHOP_ORDER_REVIEWS": REVIEW_COLUMNS,
    "SHOP_PRODUCTS": (
        "product_id",
        "product_category_name",
        "product_photos_qty",
        *PRODUCT_MEASURES,
    ),
    "SHOP_SELLERS": (
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
    ),
    "SHOP_GEOLOCATION": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    "PRODUCT_CATEGORY_NAME_TRANSLATION": (
        "product_category_name",
        "product_category_name_english",
    ),
}
# Numeric types expected by the marts. Timestamps and zip prefixes remain strings until a model parses them.
NUMERIC_TYPES = {
    **dict.fromkeys(
        ("order_item_id", "payment_sequential", "payment_installments", "review_score"),
        "bigint",
    ),
    **dict.fromkeys(("product_photos_qty", *PRODUCT_MEASURES), "bigint"),
    **dict.fromkeys(("price", "freight_value", "payment_value"), "decimal(12,2)"),
    **dict.fromkeys(("geolocation_lat", "geolocation_lng"), "double"),
}


def cast_to_source_schema(raw_df: DataFrame, table: str) -> DataFrame:
    """Select a raw table's declared columns and cast the numeric ones for the marts. Invalid numbers become null."""
    df = select_by_name(raw_df, TABLE_COLUMNS[table], f"Table {table}")
    return df.select(
        *(
            F.col(name).try_cast(NUMERIC_TYPES.get(name, "string"))
            for name in df.columns
        )
    )


def export_source(warehouse: Warehouse, table: str, data_dir: str) -> int:
    """Overwrite ``<table>.parquet`` in ``data_dir`` with the loaded table and return its row count."""
    return replace_folder(
        cast_to_source_schema(warehouse.read(table), table),
        table_path(data_dir, table.lower()),
        "parquet",
    )
