"""Approximate aggregates for very large facts.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna based
``percentile_approx`` keep a small fixed-size sketch per group and merge
sketches on the map side, so neither needs the exact distinct set or the
sorted values of a group in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch. At 0.01 an error
# of 10% is ten standard deviations away.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def approx_daily_unique_customers(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return sales.groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("est_unique_customers")
    )


def approx_revenue_quantiles(
    sales: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per exact category label, revenue quantiles whose rank error is at most 1/accuracy."""
    agg = sales.groupBy("category").agg(
        F.percentile_approx("revenue", list(quantiles), accuracy).alias("_q")
    )
    names = [f"revenue_p{int(round(q * 100))}" for q in quantiles]
    return agg.select(
        "category", *[F.col("_q")[i].cast("decimal(29,2)").alias(n) for i, n in enumerate(names)]
    )


def top_products_by_line_share(lines: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Products holding at least ``min_share`` of all order lines, repeated rows included.

    Counts per product are combined on the map side, and the catalogue bounds
    the number of groups, so exact shares cost no more than a sketch would;
    every product at or above the threshold is returned with its exact share.
    """
    total = lines.count()
    if total == 0:
        return lines.sparkSession.createDataFrame([], "product_id bigint, line_share double")
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    share = F.col("_n").cast("double") / F.lit(float(total))
    return counts.where(share >= F.lit(min_share)).select("product_id", share.alias("line_share"))
