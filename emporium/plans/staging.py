"""Staging models: rename, clean and derive, one per source table.

Each is a pure ``DataFrame -> DataFrame`` function; nothing is materialised,
so Catalyst inlines them into whichever mart reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import columns as C


def stg_users(users: DataFrame, as_of, now) -> DataFrame:
    """Customers with full name, completed-years age and age group."""
    birthdate = F.col("birthdate")
    age = C.age_years(birthdate, as_of)
    return users.select(
        F.col("id").alias("user_id"),
        F.col("name").alias("first_name"),
        F.col("surname").alias("last_name"),
        C.full_name(F.col("name"), F.col("surname")).alias("full_name"),
        F.col("email"),
        birthdate,
        age.alias("age"),
        C.age_group(age, birthdate).alias("age_group"),
        C.audit_stamp(now).alias("loaded_at"),
    )


def filter_priced(products: DataFrame) -> DataFrame:
    """Products with a positive price; NULL, zero and negative prices drop.

    A plain predicate on the column, so it reaches the Parquet scan as a
    pushed filter.
    """
    return products.where(F.col("price") > 0)


def stg_products(products: DataFrame, now) -> DataFrame:
    """Positively priced products with their price band."""
    price = F.col("price")
    return filter_priced(products).select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("category"),
        price,
        F.col("description"),
        C.price_category(price).alias("price_category"),
        C.audit_stamp(now).alias("loaded_at"),
    )


def stg_orders(orders: DataFrame, now) -> DataFrame:
    """Orders with calendar date, hour, weekday (Sunday 0) and season of the local order time."""
    ts = F.col("order_timestamp")
    return orders.select(
        F.col("id").alias("order_id"),
        F.col("user_id").alias("customer_id"),
        ts,
        C.order_date(ts).alias("order_date"),
        C.order_hour(ts).alias("order_hour"),
        C.day_of_week(ts).alias("order_day_of_week"),
        F.col("delivery_city"),
        C.season(ts).alias("season"),
        C.audit_stamp(now).alias("loaded_at"),
    )


def stg_order_items(lines: DataFrame, now) -> DataFrame:
    """Order lines with a cleaned quantity; repeated rows are kept."""
    q = F.col("quantity")
    return lines.select(
        F.col("order_id"),
        F.col("product_id"),
        q,
        C.clean_quantity(q).alias("cleaned_quantity"),
        C.audit_stamp(now).alias("loaded_at"),
    )
