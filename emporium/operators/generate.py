"""Seeded synthetic customers, orders and order lines, at any size, referentially consistent.

Every random choice is a hash of (seed, field, row number), not ``rand()``, so
the same inputs give the same rows however the data is partitioned. Drawing
"an existing key uniformly" is an equi-join of the draw with a dense 0..N-1
index over the existing keys, so no key list ever passes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.columns import ntz_literal
from emporium.operators.keys import assign_dense_ids
from emporium.operators.loading import first_per_key

# Delivery cities the generator picks from: large Russian cities, as the shop
# delivers within Russia.
CITIES = (
    "Москва", "Санкт-Петербург", "Новосибирск", "Екатеринбург", "Казань", "Нижний Новгород",
    "Челябинск", "Самара", "Омск", "Ростов-на-Дону", "Уфа", "Красноярск", "Воронеж", "Пермь",
    "Волгоград", "Краснодар", "Саратов", "Тюмень", "Тольятти", "Ижевск",
)

# Common Russian first names and surnames with the Latin spelling used in e-mail addresses.
FIRST_NAMES = (
    ("Александр", "aleksandr"), ("Мария", "mariya"), ("Дмитрий", "dmitriy"), ("Анна", "anna"),
    ("Сергей", "sergey"), ("Елена", "elena"), ("Андрей", "andrey"), ("Ольга", "olga"),
    ("Алексей", "aleksey"), ("Наталья", "natalya"), ("Иван", "ivan"), ("Татьяна", "tatyana"),
    ("Михаил", "mikhail"), ("Ирина", "irina"), ("Николай", "nikolay"), ("Светлана", "svetlana"),
)
SURNAMES = (
    ("Иванов", "ivanov"), ("Смирнов", "smirnov"), ("Кузнецов", "kuznetsov"), ("Попов", "popov"),
    ("Васильев", "vasilev"), ("Петров", "petrov"), ("Соколов", "sokolov"), ("Михайлов", "mikhaylov"),
    ("Новиков", "novikov"), ("Фёдоров", "fedorov"), ("Морозов", "morozov"), ("Волков", "volkov"),
    ("Алексеев", "alekseev"), ("Лебедев", "lebedev"), ("Семёнов", "semenov"), ("Егоров", "egorov"),
)
# Category labels of generated products, each with the word its product names start with.
PRODUCT_KINDS = (
    ("Электроника", "Наушники"), ("Книги", "Роман"), ("Одежда", "Свитер"), ("Обувь", "Кроссовки"),
    ("Игрушки", "Конструктор"), ("Спорт", "Гантели"), ("Красота", "Крем"), ("Продукты", "Чай"),
    ("Мебель", "Стул"), ("Посуда", "Чашка"), ("Сад", "Лейка"), ("Канцелярия", "Блокнот"),
)
MAIL_DOMAINS = ("example.com", "example.org", "example.net")

_WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def draw(seed: int, field: str, row: Column, modulus) -> Column:
    """A repeatable draw in [0, modulus) for ``row``, independent per ``field``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), row), F.lit(modulus) if not isinstance(modulus, Column) else modulus)


def dense_index(keys: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Distinct non-NULL ``key`` values numbered 0..N-1 in ascending order, and N."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    indexed = assign_dense_ids(distinct, key, start=-1, id_col="_idx")
    return indexed, indexed.count()


def _pick(options, seed: int, field: str, row: Column) -> Column:
    values = F.array(*[F.lit(v) for v in options])
    return F.element_at(values, (draw(seed, field, row, len(options)) + 1).cast("int"))


def generate_users(spark, n: int, seed: int, as_of: dt.date, first_id: int = 1) -> DataFrame:
    """``n`` customers with ids from ``first_id``: a first name and surname, an
    e-mail unique by construction and a birthdate 14 to 70 years before ``as_of``."""
    rows = spark.range(first_id, first_id + n)
    row = F.col("id")
    first = draw(seed, "first", row, len(FIRST_NAMES)) + 1
    last = draw(seed, "last", row, len(SURNAMES)) + 1
    first_cyr = F.element_at(F.array(*[F.lit(c) for c, _ in FIRST_NAMES]), first.cast("int"))
    first_lat = F.element_at(F.array(*[F.lit(t) for _, t in FIRST_NAMES]), first.cast("int"))
    last_cyr = F.element_at(F.array(*[F.lit(c) for c, _ in SURNAMES]), last.cast("int"))
    last_lat = F.element_at(F.array(*[F.lit(t) for _, t in SURNAMES]), last.cast("int"))
    # Surnames take the feminine ending for feminine first names (those ending in -а or -я).
    feminine = first_cyr.endswith("а") | first_cyr.endswith("я")
    surname = F.when(feminine, F.concat(last_cyr, F.lit("а"))).otherwise(last_cyr)
    youngest, oldest = (F.add_months(F.lit(as_of), -12 * years) for years in (14, 70))
    span = spark.range(1).select(F.datediff(youngest, oldest)).first()[0]
    days_back = draw(seed, "birth", row, span + 1)
    return rows.select(
        row.alias("id"),
        first_cyr.alias("name"),
        surname.alias("surname"),
        F.concat(first_lat, F.lit("."), last_lat, row.cast("string"), F.lit("@"),
                 _pick(MAIL_DOMAINS, seed, "domain", row)).alias("email"),
        F.date_sub(youngest, days_back.cast("int")).alias("birthdate"),
    )


def generate_products(stored: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` products that continue the ids of the ``stored`` ones, none with a stored name.

    A name ends in a model number above those that stored names end in. The
    kinds take turns, so twelve products cover all categories.
    """
    number = F.regexp_extract("name", r"№(\d{1,17})$", 1).try_cast("long")
    last_id, last_number = stored.agg(F.max("id"), F.max(number)).first()
    row = F.col("id")
    kinds = F.array(*[F.struct(F.lit(c).alias("category"), F.lit(w).alias("word")) for c, w in PRODUCT_KINDS])
    turn = F.pmod(row + F.xxhash64(F.lit(seed), F.lit("kind")) % len(PRODUCT_KINDS), F.lit(len(PRODUCT_KINDS)))
    return stored.sparkSession.range(1, n + 1).withColumn("_kind", F.get(kinds, turn.cast("int"))).select(
        (row + (last_id or 0)).alias("id"),
        F.concat("_kind.word", F.lit(" №"), (row + (last_number or 0)).cast("string")).alias("name"),
        "_kind.category",
        ((draw(seed, "price", row, 2_000_000) + 1) / 100).cast("decimal(18,2)").alias("price"),
        F.concat("_kind.word", F.lit(" из раздела «"), "_kind.category", F.lit("»")).alias("description"),
    )


def generate_orders(users: DataFrame, n: int, seed: int, as_of: dt.datetime) -> DataFrame:
    """``n`` orders with ids 1..n, a uniformly drawn existing customer, a time in the
    week up to ``as_of`` (inclusive) and a city from :data:`CITIES`."""
    spark = users.sparkSession
    index, count = dense_index(users, "id")
    if count == 0:
        raise ValueError("cannot draw customers from an empty table")
    rows = spark.range(1, n + 1)
    cities = F.array(*[F.lit(c) for c in CITIES])
    drawn = rows.select(
        F.col("id"),
        draw(seed, "user", F.col("id"), count).alias("_idx"),
        draw(seed, "time", F.col("id"), _WEEK_MICROS + 1).alias("_back"),
        F.element_at(cities, (draw(seed, "city", F.col("id"), len(CITIES)) + 1).cast("int")).alias("delivery_city"),
    )
    as_of_col = ntz_literal(as_of)
    return drawn.join(index.withColumnRenamed("id", "user_id"), "_idx").select(
        "id",
        "user_id",
        F.timestamp_add("MICROSECOND", -F.col("_back"), as_of_col).alias("order_timestamp"),
        "delivery_city",
    )


def generate_order_lines(orders: DataFrame, products: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` draws of (existing order, existing product, quantity 1 or 2); a draw
    repeating an earlier draw's pair is dropped, so at most ``n`` rows result."""
    spark = orders.sparkSession
    order_index, n_orders = dense_index(orders, "id")
    product_index, n_products = dense_index(products, "id")
    if n_orders == 0 or n_products == 0:
        raise ValueError("cannot draw lines without orders and products")
    draws = spark.range(n).select(
        F.col("id").alias("draw"),
        draw(seed, "order", F.col("id"), n_orders).alias("_o"),
        draw(seed, "product", F.col("id"), n_products).alias("_p"),
        (draw(seed, "quantity", F.col("id"), 2) + 1).cast("int").alias("quantity"),
    )
    lines = (
        draws.join(order_index.select(F.col("_idx").alias("_o"), F.col("id").alias("order_id")), "_o")
        .join(product_index.select(F.col("_idx").alias("_p"), F.col("id").alias("product_id")), "_p")
        .select("draw", "order_id", "product_id", "quantity")
    )
    return first_per_key(lines, ["order_id", "product_id"], "draw").select("order_id", "product_id", "quantity")
