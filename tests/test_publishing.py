"""Publishing, live views, clustered layout and raw landing."""

import os
import re

import pyarrow.parquet as pq

import golden
from shop_tables import frame, write_sources
from emporium.jobs import loads as LD
from emporium.jobs import models as M
from emporium.plans import staging_views as V


def test_views_equal_dataframe_models_and_stay_live(spark, scratch):
    shop = write_sources(spark, f"{scratch}/shop", golden.TABLES)
    V.publish_staging_views(spark, shop, golden.AS_OF, golden.NOW)
    pairs = {
        "stg_users": M.stg_users(spark, shop, golden.AS_OF, golden.NOW),
        "stg_products": M.stg_products(spark, shop, golden.NOW),
        "stg_orders": M.stg_orders(spark, shop, golden.NOW),
        "stg_order_items": M.stg_order_items(spark, shop, golden.NOW),
    }
    for name, df in pairs.items():
        assert sorted(map(tuple, spark.table(name).collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    frame(spark, "order_lines", [(6, 4, 1)]).write.mode("append").parquet(f"{shop}/order_lines.parquet")
    assert spark.table("stg_order_items").count() == len(golden.LINES) + 1


def test_refresh_is_repeatable(spark, scratch):
    shop = write_sources(spark, f"{scratch}/shop", golden.TABLES)
    a = sorted(map(tuple, LD.refresh_marts(spark, shop, f"{scratch}/a", golden.AS_OF, golden.NOW, "refresh_a").collect()))
    b = sorted(map(tuple, LD.refresh_marts(spark, shop, f"{scratch}/b", golden.AS_OF, golden.NOW, "refresh_a").collect()))
    assert a == b == sorted([("dim_users", 6), ("fct_sales", 6), ("kpi_category_sales", 3), ("kpi_daily_sales", 2)])
    assert spark.table("refresh_a.quality_report").where("not passed").count() == 2


def test_clustered_fact_layout(spark, scratch, data_dir):
    target = f"{scratch}/fact"
    out = LD.write_fact_clustered(spark, f"{data_dir}/sf0.001", target, buckets=4)
    assert out.count() == M.fct_sales(spark, f"{data_dir}/sf0.001").count()
    bucket_of = {}
    for name in os.listdir(target):
        if not name.endswith(".parquet"):
            continue
        bucket = int(re.search(r"_(\d{5})\.c\d{3}", name).group(1))
        table = pq.read_table(os.path.join(target, name), columns=["customer_id", "order_date"])
        dates = table.column("order_date").to_pylist()
        assert dates == sorted(dates)
        for c in set(table.column("customer_id").to_pylist()):
            assert bucket_of.setdefault(c, bucket) == bucket


def test_raw_landing_round_trip(spark, scratch, data_dir):
    counts = {r.table_name: r.rows_written for r in LD.land_raw_batch(spark, f"{data_dir}/sf0.001", scratch).collect()}
    for name, n in counts.items():
        landed = spark.read.parquet(f"{scratch}/batch_output/{name}")
        source = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        assert landed.count() == n == source.count()
        assert landed.schema.simpleString() == source.schema.simpleString()
        assert landed.exceptAll(source).count() == 0
    LD.land_raw_batch(spark, f"{data_dir}/sf0.001", scratch)
    assert spark.read.parquet(f"{scratch}/batch_output/shop_users").count() == counts["shop_users"]


def test_create_shop_tables_declares_typed_tables(spark, scratch):
    from emporium.sources.schemas import SCHEMAS
    names = LD.create_shop_tables(spark, "shop_case", f"{scratch}/db")
    for name in names:
        assert spark.table(f"shop_case.{name}").schema.simpleString() == SCHEMAS[name].simpleString()
    LD.create_shop_tables(spark, "shop_case", f"{scratch}/db")
    frame(spark, "shop_users", [(1, "a", "b", None, None)]).write.insertInto("shop_case.shop_users")
    assert spark.table("shop_case.shop_users").count() == 1


def test_refresh_from_co_located_sources_matches(spark, scratch):
    shop = write_sources(spark, f"{scratch}/shop", golden.TABLES)
    LD.land_co_located(spark, shop, f"{scratch}/land", "golden_landed", buckets=4).collect()
    a = LD.refresh_marts_from_catalog(spark, "golden_landed", f"{scratch}/a", golden.AS_OF, golden.NOW, "refresh_c")
    b = LD.refresh_marts(spark, shop, f"{scratch}/b", golden.AS_OF, golden.NOW, "refresh_d")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    fact_c = sorted(map(tuple, spark.table("refresh_c.fct_sales").collect()))
    assert fact_c == sorted(map(tuple, spark.table("refresh_d.fct_sales").collect()))
