"""Report and data-quality jobs written as plain SQL (DuckDB dialect) over the
source tables and the marts, as an independent statement of their rules for tests."""

from __future__ import annotations

from emporium.params import FRESHNESS_AS_OF, FRESHNESS_MAX_AGE_SECONDS

CATALOG_PROFILE_SQL = """
select category, count(*) as product_count, min(price) as min_price, max(price) as max_price,
  cast(round(avg(cast(price as decimal(38,6)))) as decimal(22,0)) as avg_price
from shop_products group by category order by product_count desc, category asc nulls first
"""

FIRST_PRODUCTS_BY_ID_SQL = "select id, name, category, price from shop_products order by id limit 10"

TABLE_STATS_SQL = """
select 'shop_users' as table_name, count(*) as row_count, min(id) as min_id from shop_users
union all select 'shop_products', count(*), min(id) from shop_products
union all select 'shop_orders', count(*), min(id) from shop_orders
union all select 'order_lines', count(*), min(order_id) from order_lines
"""

REVENUE_BY_CITY_SQL = f"""
select delivery_city, count(distinct order_id) as total_orders, count(distinct customer_id) as unique_customers,
  cast(sum(revenue) as decimal(38,2)) as total_revenue, cast(sum(quantity) as bigint) as total_items_sold
from fct_sales f group by delivery_city
"""

SEASON_CATEGORY_REVENUE_SQL = f"""
select season, category, count(distinct order_id) as total_orders,
  cast(sum(revenue) as decimal(38,2)) as total_revenue, cast(sum(quantity) as bigint) as total_items_sold
from fct_sales f group by season, category
"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
select cast(date_trunc('month', order_date) as date) as order_month, category,
  count(distinct order_id) as total_orders,
  cast(sum(revenue) as decimal(38,2)) as total_revenue, cast(sum(quantity) as bigint) as total_items_sold
from fct_sales f group by 1, 2
"""

WEEKDAY_HOUR_PROFILE_SQL = f"""
select order_day_of_week, order_hour, count(distinct order_id) as total_orders, count(*) as sales_lines,
  cast(sum(revenue) as decimal(38,2)) as total_revenue
from fct_sales f group by 1, 2
"""

SEGMENT_SUMMARY_SQL = f"""
select customer_segment, count(*) as customers,
  count(*) filter (where total_orders > 0) as customers_with_orders,
  cast(sum(total_spent) as decimal(38,2)) as total_spent,
  cast(cast(sum(total_spent) as decimal(38,2)) as double) / count(*) as avg_spent,
  cast(sum(total_orders) as double) / count(total_orders) as avg_orders
from dim_users d group by customer_segment
"""

AGE_GROUP_SALES_SQL = f"""
select d.age_group, count(distinct f.customer_id) as unique_customers, count(distinct f.order_id) as total_orders,
  cast(sum(f.revenue) as decimal(38,2)) as total_revenue
from fct_sales f left join dim_users d on f.customer_id = d.user_id
group by d.age_group
"""

PRICE_BAND_MIX_SQL = f"""
select price_category, count(*) as sales_lines, cast(sum(quantity) as bigint) as total_items_sold,
  cast(sum(revenue) as decimal(38,2)) as total_revenue,
  cast(cast(sum(revenue) as decimal(38,2)) as double)
    / cast(sum(cast(sum(revenue) as decimal(38,2))) over () as double) as revenue_share
from fct_sales f group by price_category
"""

ORDERS_WITHOUT_LINES_SQL = """
select distinct o.id, o.user_id, o.order_timestamp, o.delivery_city
from shop_orders o where not exists (select 1 from order_lines l where l.order_id = o.id)
"""

RECONCILE_MART_REVENUE_SQL = f"""
select 'fct_sales' as measure, cast(coalesce(sum(revenue), 0) as decimal(38,2)) as total_revenue from fct_sales f
union all select 'kpi_daily_sales', cast(coalesce(sum(total_revenue), 0) as decimal(38,2)) from kpi_daily_sales k
union all select 'kpi_category_sales', cast(coalesce(sum(total_revenue), 0) as decimal(38,2)) from kpi_category_sales c
union all select 'dim_users', cast(coalesce(sum(total_spent), 0) as decimal(38,2)) from dim_users d
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
select cast(row_number() over (order by total_spent desc, user_id asc) as integer) as spend_rank,
  user_id, full_name, total_spent, total_orders, customer_segment
from dim_users d order by total_spent desc, user_id asc limit 100
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
select category, product_rank, product_id, product_name, product_revenue, items_sold from (
  select category, product_id, min(product_name) as product_name,
    cast(sum(revenue) as decimal(38,2)) as product_revenue, cast(sum(quantity) as bigint) as items_sold,
    cast(row_number() over (partition by category order by sum(revenue) desc nulls last, product_id) as integer)
      as product_rank
  from fct_sales f group by category, product_id
) where product_rank <= 5
"""

CUSTOMER_COHORT_RETENTION_SQL = """
with m as (select distinct user_id, cast(date_trunc('month', order_timestamp) as date) as order_month from shop_orders),
c as (select user_id, min(order_month) as cohort_month from m group by user_id),
s as (select cohort_month, count(*) as cohort_size from c group by cohort_month)
select c.cohort_month,
  cast(date_diff('month', c.cohort_month, m.order_month) as integer) as months_since,
  count(*) as active_customers, s.cohort_size
from m join c using (user_id) join s using (cohort_month)
group by c.cohort_month, months_since, s.cohort_size
"""

DAILY_REVENUE_TREND_SQL = f"""
with k as (select order_date, total_revenue from kpi_daily_sales x)
select a.order_date, a.total_revenue,
  cast((select sum(coalesce(b.total_revenue, 0)) from k b where b.order_date <= a.order_date) as decimal(38,2))
    as cumulative_revenue,
  cast((select sum(coalesce(b.total_revenue, 0)) from k b
        where b.order_date between a.order_date - interval 6 day and a.order_date) as decimal(38,2))
    as trailing_7d_revenue
from k a
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = """
with d as (select distinct user_id, cast(order_timestamp as date) as order_date from shop_orders),
f as (select user_id, min(order_date) as first_date from d group by user_id)
select d.order_date, count(*) as customers,
  count(*) filter (where d.order_date = f.first_date) as new_customers,
  count(*) - count(*) filter (where d.order_date = f.first_date) as returning_customers
from d join f using (user_id) group by d.order_date
"""

REPEAT_PURCHASE_GAPS_SQL = """
select user_id, count(distinct id) as order_count,
  case when count(distinct id) > 1 then
    (epoch_us(max(order_timestamp)) - epoch_us(min(order_timestamp))) / 86400e6 / (count(distinct id) - 1)
  end as mean_gap_days
from shop_orders group by user_id
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
select unique_products_count, count(*) as orders, cast(sum(total_items_count) as bigint) as items
from int_order_aggregates a group by unique_products_count
"""

CHECK_PRIMARY_KEY_SQL = """
select 'shop_users' as table_name, id as key_1, cast(null as bigint) as key_2, count(*) as occurrences
  from shop_users group by id having count(*) > 1 or id is null
union all select 'shop_products', id, null, count(*) from shop_products group by id having count(*) > 1 or id is null
union all select 'shop_orders', id, null, count(*) from shop_orders group by id having count(*) > 1 or id is null
union all select 'order_lines', order_id, product_id, count(*) from order_lines group by order_id, product_id
  having count(*) > 1 or order_id is null or product_id is null
"""

CHECK_FOREIGN_KEYS_SQL = """
select 'orders_users' as relationship, user_id as orphan_key, count(*) as child_rows from shop_orders
  where user_id is not null and user_id not in (select id from shop_users where id is not null) group by user_id
union all select 'lines_orders', order_id, count(*) from order_lines
  where order_id is not null and order_id not in (select id from shop_orders where id is not null) group by order_id
union all select 'lines_products', product_id, count(*) from order_lines
  where product_id is not null and product_id not in (select id from shop_products where id is not null) group by product_id
"""

CHECK_POSITIVE_VALUES_SQL = """
select 'shop_products' as table_name, id as id_1, cast(null as bigint) as id_2, cast(price as decimal(18,2)) as bad_value
  from shop_products where price <= 0
union all select 'order_lines', order_id, product_id, cast(quantity as decimal(18,2)) from order_lines where quantity <= 0
"""

CHECK_MAX_LENGTH_SQL = """
select 'shop_users' as table_name, 'name' as column_name, id as row_id, cast(length(name) as integer) as char_length
  from shop_users where length(name) > 50
union all select 'shop_users', 'surname', id, length(surname) from shop_users where length(surname) > 50
union all select 'shop_users', 'email', id, length(email) from shop_users where length(email) > 50
union all select 'shop_products', 'name', id, length(name) from shop_products where length(name) > 50
union all select 'shop_products', 'category', id, length(category) from shop_products where length(category) > 50
union all select 'shop_orders', 'delivery_city', id, length(delivery_city) from shop_orders where length(delivery_city) > 50
"""

_FRESH = f"TIMESTAMP '{FRESHNESS_AS_OF.strftime('%Y-%m-%d %H:%M:%S')}'"
CHECK_FRESHNESS_SQL = f"""
select max(order_timestamp) as newest_order_timestamp,
  cast(floor((epoch_us({_FRESH}) - epoch_us(max(order_timestamp))) / 1e6) as bigint) as age_seconds,
  floor((epoch_us({_FRESH}) - epoch_us(max(order_timestamp))) / 1e6) > {FRESHNESS_MAX_AGE_SECONDS} as stale
from shop_orders
"""

QUALITY_REPORT_SQL = f"""
select 'not_null' as test_name, 'shop_users' as table_name, 'id' as column_name,
  count(*) filter (where id is null) as failures from shop_users
union all select 'not_null', 'shop_users', 'name', count(*) filter (where name is null) from shop_users
union all select 'not_null', 'shop_users', 'email', count(*) filter (where email is null) from shop_users
union all select 'not_null', 'shop_products', 'id', count(*) filter (where id is null) from shop_products
union all select 'not_null', 'shop_products', 'price', count(*) filter (where price is null) from shop_products
union all select 'not_null', 'shop_orders', 'id', count(*) filter (where id is null) from shop_orders
union all select 'not_null', 'shop_orders', 'user_id', count(*) filter (where user_id is null) from shop_orders
union all select 'not_null', 'shop_orders', 'order_timestamp', count(*) filter (where order_timestamp is null) from shop_orders
union all select 'not_null', 'order_lines', 'order_id', count(*) filter (where order_id is null) from order_lines
union all select 'not_null', 'order_lines', 'product_id', count(*) filter (where product_id is null) from order_lines
union all select 'not_null', 'order_lines', 'quantity', count(*) filter (where quantity is null) from order_lines
union all select 'unique', 'shop_users', 'id',
  (select count(*) from (select id from shop_users where id is not null group by id having count(*) > 1))
union all select 'unique', 'shop_products', 'id',
  (select count(*) from (select id from shop_products where id is not null group by id having count(*) > 1))
union all select 'unique', 'shop_products', 'name',
  (select count(*) from (select name from shop_products where name is not null group by name having count(*) > 1))
union all select 'unique', 'shop_orders', 'id',
  (select count(*) from (select id from shop_orders where id is not null group by id having count(*) > 1))
union all select 'positive_revenue', 'fct_sales', null, (select count(*) from fct_sales f where revenue <= 0)
union all select 'unique_sales_id', 'fct_sales', null,
  (select count(*) from (select sales_id from fct_sales f group by sales_id having count(*) > 1))
"""

QUALITY_REPORT_ORACLE_SQL = f"select *, failures = 0 as passed from ({QUALITY_REPORT_SQL}) q"

SEED_CATALOG_IF_EMPTY_SQL = "select id, name, category, price, description from shop_products"

LAND_RAW_BATCH_SQL = """
select 'shop_users' as table_name, count(*) as rows_written from shop_users
union all select 'shop_products', count(*) from shop_products
union all select 'shop_orders', count(*) from shop_orders
union all select 'order_lines', count(*) from order_lines
"""

LAND_CO_LOCATED_SQL = LAND_RAW_BATCH_SQL

WRITE_FACT_CLUSTERED_SQL = "select * from fct_sales"

PUBLISH_STAGING_VIEWS_SQL = """
select 'stg_users' as view_name, count(*) as row_count from shop_users
union all select 'stg_products', count(*) from shop_products where price > 0
union all select 'stg_orders', count(*) from shop_orders
union all select 'stg_order_items', count(*) from order_lines
"""

REFRESH_MARTS_SQL = f"""
select 'fct_sales' as mart, count(*) as row_count from fct_sales a
union all select 'dim_users', count(*) from dim_users b
union all select 'kpi_daily_sales', count(*) from kpi_daily_sales c
union all select 'kpi_category_sales', count(*) from kpi_category_sales d
"""

APPROX_TOP_PRODUCTS_SQL = """
select product_id, count(*) / (select count(*) from order_lines)::double as line_share
from order_lines group by product_id
having count(*) / (select count(*) from order_lines)::double >= 0.02
"""

PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = f"""
with c as (select distinct order_id, product_id from fct_sales f)
select a.product_id as product_a, b.product_id as product_b, count(*) as orders_together
from c a join c b on a.order_id = b.order_id and a.product_id < b.product_id
group by 1, 2 having count(*) >= 20
"""


def _label_variants_sql(table: str, col: str) -> str:
    return f"""
with s as (select lower(trim({col})) as folded_label, {col} as label, count(*) as rows
           from {table} where {col} is not null group by 1, 2),
c as (select folded_label, count(*) as spellings from s group by 1 having count(*) > 1)
select s.folded_label, s.label, s.rows, c.spellings from s join c using (folded_label)
"""


CATEGORY_LABEL_VARIANTS_SQL = _label_variants_sql("shop_products", "category")
CITY_LABEL_VARIANTS_SQL = _label_variants_sql("shop_orders", "delivery_city")

EMAIL_CASE_CONFLICTS_SQL = """
with k as (select id, email, lower(trim(email)) as folded_email from shop_users where email is not null),
g as (select folded_email, count(*) as group_size from k group by 1 having count(distinct email) > 1)
select k.folded_email, k.id as user_id, k.email, g.group_size from k join g using (folded_email)
"""

LINES_OUTSIDE_FACT_SQL = """
select reason, count(*) as lines, cast(sum(quantity) as bigint) as items from (
  select l.quantity,
    case when not exists (select 1 from shop_orders o where o.id = l.order_id) then 'unknown_order'
         when not exists (select 1 from shop_products p where p.id = l.product_id) then 'unknown_product'
         when not exists (select 1 from shop_products p where p.id = l.product_id and p.price > 0)
           then 'unpriced_product'
    end as reason
  from order_lines l
) x where reason is not null group by reason
"""

REPEATED_KEYS_IN_NEW_LINES_SQL = """
select order_id, product_id, cast(count(*) as bigint) as occurrences from (
  select order_id, product_id, 0 as arriving from order_lines
  union all select order_id, product_id, 1 from line_arrivals
) x group by order_id, product_id
having max(arriving) = 1 and (count(*) > 1 or order_id is null or product_id is null)
"""
