"""What the lakehouse expects of its seven raw entities.

One place holds the entity names, the raw file names accepted for each, the columns
the quality gate requires, and the value rules it enforces.
"""

from __future__ import annotations

# The seven entities loaded into bronze, in load order.
ENTITIES = ("customers", "orders", "order_items", "order_payments", "products",
            "sellers", "geolocation")

# Accepted raw file names per entity, in order of preference: the short name wins
# when both exist.
def candidate_files(entity: str) -> tuple[str, str]:
    return (f"{entity}.csv", f"mkt_{entity}_dataset.csv")


# Stored extracts name the orders entity ``order_headers``; all others keep their name.
EXTRACT_TABLE = {e: ("order_headers" if e == "orders" else e) for e in ENTITIES}

# Columns each bronze table must have (extra columns are allowed): 25 in all.
REQUIRED_COLUMNS = {
    "customers": ("customer_id", "customer_unique_id", "customer_city", "customer_state"),
    "orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
               "order_estimated_delivery_date"),
    "order_items": ("order_id", "order_item_id", "product_id", "seller_id", "price",
                    "freight_value"),
    "order_payments": ("order_id", "payment_type", "payment_value"),
    "products": ("product_id",),
    "sellers": ("seller_id", "seller_city", "seller_state"),
    "geolocation": ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
}

# Id columns that must never be NULL: 10 in all.
NOT_NULL_COLUMNS = {
    "customers": ("customer_id",),
    "orders": ("order_id", "customer_id"),
    "order_items": ("order_id", "product_id", "seller_id"),
    "order_payments": ("order_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "geolocation": ("geolocation_zip_code_prefix",),
}

# Amounts that must not be negative.
NON_NEGATIVE_COLUMNS = {
    "order_payments": ("payment_value",),
    "order_items": ("price", "freight_value"),
}

# Coordinates and their inclusive bounds.
RANGE_COLUMNS = {
    "geolocation": (("geolocation_lat", -90.0, 90.0), ("geolocation_lng", -180.0, 180.0)),
}

# Raw timestamp columns of the orders entity.
ORDER_TIMESTAMP_COLUMNS = ("order_purchase_timestamp", "order_approved_at",
                           "order_delivered_carrier_date", "order_delivered_customer_date",
                           "order_estimated_delivery_date")

# Columns of each raw extract, in file order.  Bronze keeps every column it finds;
# these lists only serve readers that need a fixed text schema.
RAW_COLUMNS = {
    "orders": ("order_id", "customer_id", "order_status") + ORDER_TIMESTAMP_COLUMNS,
    "customers": ("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                  "customer_city", "customer_state"),
    "order_items": ("order_id", "order_item_id", "product_id", "seller_id",
                    "shipping_limit_date", "price", "freight_value"),
    "order_payments": ("order_id", "payment_sequential", "payment_type",
                       "payment_installments", "payment_value"),
    "products": ("product_id", "product_category_name", "product_name_length",
                 "product_description_length", "product_photos_qty", "product_weight_g",
                 "product_length_cm", "product_height_cm", "product_width_cm"),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "geolocation": ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                    "geolocation_city", "geolocation_state"),
}
