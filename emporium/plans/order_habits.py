"""What customers buy in successive orders, and who is likely to order again soon."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import PrefixSpan
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.sources.tables import materialize

HABITS = ("log_orders", "recent_orders", "recency_days", "tenure_days", "orders_per_month")
WINDOW_DAYS = 30


def frequent_purchase_sequences(orders: DataFrame, lines: DataFrame, min_support: float) -> DataFrame:
    """Sequences of two or more products that ``min_support`` of the customers bought in successive orders.

    Orders placed at the same moment count as one. Orders without a time have no place in a
    sequence, but their customers count. A customer's products are one row of the search.
    """
    placed = orders.where("user_id is not null").select(F.col("id").alias("order_id"), "user_id", "order_timestamp").distinct()
    bought = lines.where("product_id is not null").select("order_id", "product_id").distinct()
    baskets = placed.join(bought, "order_id").groupBy("user_id", "order_timestamp").agg(F.collect_set("product_id").alias("items"))
    in_order = F.filter(F.sort_array(F.collect_list(F.struct("order_timestamp", "items"))), lambda b: b.order_timestamp.isNotNull())
    histories = materialize(baskets.groupBy("user_id").agg(in_order["items"].alias("sequence")).select("sequence"), "histories")
    least = Decimal(str(min_support)) * histories.count()
    # The search rounds its own threshold in floating point, so it gets a slightly lower one.
    found = PrefixSpan(minSupport=min_support * (1 - 1e-9), maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(histories)
    return found.where(
        (F.size("sequence") > 1) & F.forall("sequence", lambda items: F.size(items) == 1) & (F.col("freq") >= F.lit(least))
    ).select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("customers"))


def _habits(days: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer with an order up to ``as_of``: habits until then, and whether an order followed in the window after."""
    date, until = F.col("order_date"), F.lit(as_of)
    past = date <= until
    count = F.sum(F.when(past, F.col("orders")).otherwise(0))
    recent = F.sum(F.when(past & (date > F.date_sub(until, WINDOW_DAYS)), F.col("orders")).otherwise(0))
    tenure = F.datediff(until, F.min("order_date"))
    return days.where(date <= F.date_add(until, WINDOW_DAYS)).groupBy("customer_id").agg(
        count.alias("n"), F.log1p(count).alias("log_orders"), recent.alias("recent_orders"),
        F.datediff(until, F.max(F.when(past, date))).alias("recency_days"), tenure.alias("tenure_days"),
        (count * WINDOW_DAYS / (tenure + WINDOW_DAYS)).alias("orders_per_month"), F.max(~past).alias("ordered"),
    ).where("n > 0")


def predict_repeat_orders(orders: DataFrame) -> DataFrame:
    """Each customer's chance of an order in the next 30 days, as of the newest order date and of 30 days before.

    Each prediction is learned from what customers did in the 30 days before its date. While no
    customer is old enough for that, the chance is orders / (orders + 1). ``ordered`` tells
    what happened, NULL for the newest date.
    """
    rows = orders.where("user_id is not null and order_timestamp is not null").select(
        "id", F.col("user_id").alias("customer_id"), F.to_date("order_timestamp").alias("order_date")).distinct()
    days = materialize(rows.groupBy("customer_id", "order_date").agg(F.count("*").alias("orders")), "order-days")
    newest = days.agg(F.max("order_date")).first()[0] or dt.date(1970, 1, 1)
    features = VectorAssembler(inputCols=list(HABITS), outputCol="habits")
    learner = LogisticRegression(featuresCol="habits", labelCol="label", regParam=0.001)
    parts = []
    for back in (0, WINDOW_DAYS):
        as_of = newest - dt.timedelta(days=back)
        known = _habits(days, as_of - dt.timedelta(days=WINDOW_DAYS)).withColumn("label", F.col("ordered").cast("double"))
        customers, chance = _habits(days, as_of), F.col("n") / (F.col("n") + 1)
        if not known.isEmpty():
            customers = Pipeline(stages=[features, learner]).fit(known).transform(customers)
            chance = vector_to_array("probability")[1]
        happened = F.col("ordered") if back else F.lit(None).cast("boolean")
        parts.append(customers.select(
            F.lit(as_of).alias("as_of_date"), "customer_id", chance.alias("probability"), happened.alias("ordered")))
    return parts[0].unionByName(parts[1])
