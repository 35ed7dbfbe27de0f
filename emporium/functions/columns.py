"""Column expressions shared by the models.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL key part before hashing: the placeholder of the
# widely used surrogate-key convention, so keys agree with marts built that way.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Allowed label sets of the derived columns, in the order the rules assign them.
PRICE_BANDS = ("Budget", "Standard", "Premium", "Luxury")
SEASONS = ("Winter", "Spring", "Summer", "Autumn")
AGE_GROUPS = ("Unknown", "Under 18", "18-25", "26-35", "36-50", "50+")
SEGMENTS = ("No purchases", "VIP", "Regular", "Occasional", "New")


def as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def ntz_literal(value) -> Column:
    """A local wall-clock timestamp (``timestamp_ntz``) that no session time zone can shift.

    Built from text, because a Python ``datetime`` literal is first read as an
    instant in the session's zone.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def clean_quantity(q: Column) -> Column:
    """Zero and negative counts become 1; NULL stays NULL (``greatest`` would give 1)."""
    return F.when(q <= 0, F.lit(1)).otherwise(q)


def price_category(price: Column) -> Column:
    """Price band. A price strictly between 5000 and 5001 matches no band and is Luxury."""
    return (
        F.when(price < 1000, "Budget")
        .when(price.between(1000, 5000), "Standard")
        .when(price.between(5001, 20000), "Premium")
        .otherwise("Luxury")
    )


def order_month(ts: Column) -> Column:
    """Month number 1-12 of the order time."""
    return F.month(ts)


def season(ts: Column) -> Column:
    """Season of the month of ``ts``; NULL falls through to Autumn."""
    m = order_month(ts)
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .otherwise("Autumn")
    )


def age_years(birthdate: Column, as_of) -> Column:
    """Completed calendar years from ``birthdate`` to ``as_of``.

    A birthday on 29 February is completed on 1 March in other years. A
    birthdate after ``as_of`` gives the negative of the completed years the
    other way, i.e. truncation toward zero.
    """
    as_of = as_column(as_of)
    years = F.year(as_of) - F.year(birthdate)
    md_birth = F.month(birthdate) * 100 + F.dayofmonth(birthdate)
    md_asof = F.month(as_of) * 100 + F.dayofmonth(as_of)
    forward = years - F.when(md_asof < md_birth, 1).otherwise(0)
    backward = years + F.when(md_asof > md_birth, 1).otherwise(0)
    return F.when(birthdate.isNull(), F.lit(None).cast("int")).when(
        birthdate <= as_of, forward
    ).otherwise(backward).cast("int")


def age_group(age: Column, birthdate: Column) -> Column:
    return (
        F.when(birthdate.isNull(), "Unknown")
        .when(age < 18, "Under 18")
        .when(age.between(18, 25), "18-25")
        .when(age.between(26, 35), "26-35")
        .when(age.between(36, 50), "36-50")
        .otherwise("50+")
    )


def customer_segment(spent: Column) -> Column:
    """Spend segment; reads the spend before missing values are defaulted to 0."""
    return (
        F.when(spent.isNull(), "No purchases")
        .when(spent >= 50000, "VIP")
        .when(spent >= 10000, "Regular")
        .when(spent >= 1000, "Occasional")
        .otherwise("New")
    )


def default_zero(col: Column) -> Column:
    return F.coalesce(col, F.lit(0))


def full_name(first: Column, last: Column) -> Column:
    """First name, a space, last name; a NULL part reads as empty text, the space stays."""
    return F.concat_ws("", first, F.lit(" "), last)


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``."""
    parts = [F.coalesce(c.cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def order_date(ts: Column) -> Column:
    return ts.cast("date")


def order_hour(ts: Column) -> Column:
    return F.hour(ts)


def day_of_week(ts: Column) -> Column:
    """Sunday 0 through Saturday 6 (Spark's ``dayofweek`` starts at 1)."""
    return F.dayofweek(ts) - 1


def month_start_utc(d: Column) -> Column:
    """00:00 UTC on the first day of the month of date ``d``, as a timestamp.

    Built from the day number so the session time zone plays no part.
    """
    return F.timestamp_seconds(F.unix_date(F.trunc(d, "month")).cast("long") * 86400)


def audit_stamp(now) -> Column:
    """The load or update moment, a literal so a run's rows all carry one value."""
    if isinstance(now, Column):
        return now
    if isinstance(now, _dt.datetime) and now.tzinfo is None:
        now = now.replace(tzinfo=_dt.timezone.utc)
    return F.lit(now).cast("timestamp")


def line_revenue(quantity: Column, price: Column) -> Column:
    """Exact product of an integer count and a decimal price."""
    return quantity * price


def safe_ratio(a: Column, b: Column) -> Column:
    """``a / b`` as a double, NULL when ``b`` is 0 or NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def mean_double(col: Column) -> Column:
    """Mean of the non-NULL values as a double, from the exact sum.

    Summing exactly and dividing once keeps money means reproducible across
    engines, where a decimal ``avg`` would round to six places first.
    """
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def money_sum(col: Column) -> Column:
    """Exact sum of a money column; NULL when every value is NULL."""
    return F.sum(col).cast("decimal(38,2)")


def round_whole(x: Column) -> Column:
    """Round a decimal to a whole number, halves away from zero."""
    return F.round(x, 0)


def micros_to_local(micros: Column) -> Column:
    """Epoch microseconds read as local wall-clock time, without a zone shift."""
    return F.timestamp_add("MICROSECOND", micros, ntz_literal(_dt.datetime(1970, 1, 1)))


def millis_hour_utc(millis: Column) -> Column:
    """Epoch milliseconds truncated to the hour, as a timestamp instant."""
    return F.timestamp_millis(millis - F.pmod(millis, F.lit(3600000)))
