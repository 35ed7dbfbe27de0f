"""One-row pins of the rules that a plausible translation gets wrong."""

import datetime as dt
import hashlib
from decimal import Decimal as D

from pyspark.sql import functions as F

from emporium.functions import columns as C


def one(spark, expr, schema="x int", value=(None,)):
    return spark.createDataFrame([value], schema).select(expr.alias("v")).first().v


def test_weekday_starts_sunday_at_zero(spark):
    assert one(spark, C.day_of_week(F.lit(dt.datetime(2026, 2, 22, 12)).cast("timestamp_ntz"))) == 0
    assert one(spark, C.day_of_week(F.lit(dt.datetime(2026, 2, 28, 12)).cast("timestamp_ntz"))) == 6


def test_leap_day_birthday_completes_on_first_of_march(spark):
    b = F.lit(dt.date(2008, 2, 29))
    assert one(spark, C.age_years(b, dt.date(2026, 2, 28))) == 17
    assert one(spark, C.age_years(b, dt.date(2026, 3, 1))) == 18
    assert one(spark, C.age_years(b, dt.date(2028, 2, 29))) == 20


def test_future_birthdate_truncates_toward_zero(spark):
    assert one(spark, C.age_years(F.lit(dt.date(2027, 6, 1)), dt.date(2027, 1, 1))) == 0
    assert one(spark, C.age_years(F.lit(dt.date(2028, 6, 1)), dt.date(2027, 1, 1))) == -1


def test_price_band_gap_is_luxury(spark):
    bands = [one(spark, C.price_category(F.lit(D(p)).cast("decimal(18,2)")))
             for p in ("999.99", "1000", "5000", "5000.50", "5001", "20000", "20000.01")]
    assert bands == ["Budget", "Standard", "Standard", "Luxury", "Premium", "Premium", "Luxury"]


def test_null_quantity_stays_null(spark):
    assert one(spark, C.clean_quantity(F.col("x"))) is None
    assert one(spark, C.clean_quantity(F.col("x")), value=(-3,)) == 1


def test_full_name_keeps_space_for_null_part(spark):
    df = spark.createDataFrame([(None, "Орлова"), (" Ян", "")], "a string, b string")
    assert [r.v for r in df.select(C.full_name(F.col("a"), F.col("b")).alias("v")).collect()] == [" Орлова", " Ян "]


def test_surrogate_key(spark):
    assert one(spark, C.surrogate_key(F.lit(1), F.lit(2))) == hashlib.md5(b"1-2").hexdigest()
    placeholder = f"1-{C.SURROGATE_NULL}".encode()
    assert one(spark, C.surrogate_key(F.lit(1), F.lit(None))) == hashlib.md5(placeholder).hexdigest()


def test_segments_and_age_groups(spark):
    segs = [one(spark, C.customer_segment(F.lit(v).cast("decimal(38,2)")))
            for v in (None, 50000, 49999.99, 10000, 1000, 999.99)]
    assert segs == ["No purchases", "VIP", "Regular", "Regular", "Occasional", "New"]


def test_micros_read_as_local_time(spark):
    v = one(spark, C.micros_to_local(F.lit(1773837296123456)))
    assert v == dt.datetime(2026, 3, 18, 12, 34, 56, 123456)


def test_month_start_is_utc_midnight(spark):
    v = one(spark, F.unix_timestamp(C.month_start_utc(F.lit(dt.date(2026, 3, 18)))))
    assert v == int(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc).timestamp())


def test_null_sorts_first_in_category_kpis(spark):
    from emporium.plans import marts
    sales = spark.createDataFrame(
        [("a", 1, 1, D("5.00"), 1), (None, 2, 2, None, 1)],
        "category string, order_id bigint, product_id bigint, revenue decimal(29,2), quantity int")
    assert [r.category for r in marts.kpi_category_sales(sales).collect()] == [None, "a"]
