"""Declared schemas of the shop and flight tables.

Every column is nullable so that quality checks can be given bad rows.
Money is decimal(12,2); discounts are fractions decimal(4,2); timestamps are
UTC instants; clock columns are local HHMM integers (1345 is 13:45).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Columns of each table in stored order, as (name, Spark type name).
COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "customers": (("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
                  ("region", "string"), ("signup_date", "date"), ("updated_at", "timestamp")),
    "products": (("product_id", "bigint"), ("category", "string"), ("product_name", "string"),
                 ("unit_price", "decimal(12,2)")),
    "shop_orders": (("order_id", "bigint"), ("customer_id", "bigint"), ("order_date", "date"),
                    ("total_amount", "decimal(12,2)"), ("order_status", "string"),
                    ("updated_at", "timestamp")),
    "order_items": (("order_item_id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"),
                    ("quantity", "int"), ("unit_price", "decimal(12,2)"),
                    ("discount", "decimal(4,2)")),
    "promotions": (("promotion_id", "bigint"), ("product_id", "bigint"), ("start_date", "date"),
                   ("end_date", "date"), ("discount_percent", "decimal(5,2)")),
    "flights": (("flight_date", "date"), ("airline", "string"), ("fl_num", "int"),
                ("tail_num", "string"), ("origin", "string"), ("dest", "string"),
                ("sched_dep_time", "int"), ("dep_time", "int"), ("sched_arr_time", "int"),
                ("arr_time", "int"), ("actual_elapsed_time", "int"), ("distance", "int"),
                ("cancelled", "int"), ("diverted", "int"), ("loaded_at", "timestamp")),
    "airports": (("faa", "string"), ("name", "string"), ("lat", "double"), ("lon", "double"),
                 ("alt", "int"), ("tz", "double"), ("dst", "string"), ("tzone", "string")),
}

# Spark DDL strings of the declared schemas.
SCHEMAS: dict[str, str] = {t: ", ".join(f"{n} {ty}" for n, ty in cols)
                           for t, cols in COLUMNS.items()}

# The five shop tables in load order, with their primary keys.
SHOP_TABLES = ("customers", "products", "shop_orders", "order_items", "promotions")
PRIMARY_KEYS: dict[str, str] = {
    "customers": "customer_id",
    "products": "product_id",
    "shop_orders": "order_id",
    "order_items": "order_item_id",
    "promotions": "promotion_id",
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("promotions", "product_id", "products", "product_id"),
)


def schema_of(name: str) -> StructType:
    """The declared StructType of a table (needs an active session to parse the DDL)."""
    return StructType.fromDDL(SCHEMAS[name])
