"""Change-capture and arrival-stream jobs stated as batch SQL (DuckDB dialect).

A stream's final result equals the same rules applied once to the whole
table; these statements give that result independently for tests.
"""

from __future__ import annotations

RECORDS_SQL = """
select distinct on (topic, kafka_partition, kafka_offset) *,
  case
    when msg_value is null then 'tombstone'
    when not coalesce(json_valid(msg_value), false)
      or json_type(msg_value) <> 'OBJECT'
      or coalesce(json_type(msg_value, '$.op'), '') <> 'VARCHAR'
      or coalesce(json_type(msg_value, '$.source'), '') <> 'OBJECT' then 'unparsable'
    when coalesce(json_extract_string(msg_value, '$.source.schema') = 'shop'
                  and json_extract_string(msg_value, '$.source.table') = 'orders', false) = false then 'other_table'
    when json_extract_string(msg_value, '$.op') = 'd' then 'delete'
    when json_extract_string(msg_value, '$.op') not in ('r', 'c', 'u') then 'other_op'
  end as reason
from order_changes
"""

CDC_LAND_ORDER_CHANGES_SQL = f"""
select try_cast(json_extract(msg_value, '$.after.id') as bigint) as id,
  try_cast(json_extract(msg_value, '$.after.user_id') as bigint) as user_id,
  make_timestamp(try_cast(json_extract(msg_value, '$.after.order_timestamp') as bigint)) as order_timestamp,
  json_extract_string(msg_value, '$.after.delivery_city') as delivery_city,
  json_extract_string(msg_value, '$.op') as op,
  try_cast(json_extract(msg_value, '$.source.lsn') as bigint) as lsn,
  try_cast(json_extract(msg_value, '$.source.ts_ms') as bigint) as source_ts_ms,
  kafka_partition, kafka_offset
from ({RECORDS_SQL}) r where reason is null
"""

CDC_REJECTED_RECORDS_SQL = f"""
select topic, kafka_partition, kafka_offset, msg_value, reason from ({RECORDS_SQL}) r where reason is not null
"""

CDC_CURRENT_ORDERS_SQL = f"""
select id, user_id, order_timestamp, delivery_city, lsn from (
  select *, row_number() over (partition by id order by lsn desc) as rn
  from ({CDC_LAND_ORDER_CHANGES_SQL}) l
) where rn = 1
"""

UPSERT_ORDERS_FROM_CHANGES_SQL = f"""
with c as ({CDC_CURRENT_ORDERS_SQL})
select distinct id, user_id, order_timestamp, delivery_city from shop_orders o
  where not exists (select 1 from c where c.id = o.id)
union all select id, user_id, order_timestamp, delivery_city from c
"""


CDC_HOURLY_CHANGE_COUNTS_SQL = f"""
select make_timestamp((source_ts_ms - source_ts_ms % 3600000) * 1000) as change_hour, op,
  count(distinct lsn) as changes
from ({CDC_LAND_ORDER_CHANGES_SQL}) l group by 1, 2
"""

STREAM_LINE_REVENUE_SQL = f"""
with o as (select distinct id, user_id, cast(order_timestamp as date) as order_date from shop_orders),
p as (select id as product_id, price from shop_products where price > 0)
select a.arrival_seq, a.order_id, a.product_id, o.user_id as customer_id, o.order_date,
  case when a.quantity <= 0 then 1 else a.quantity end as quantity, p.price as unit_price,
  cast((case when a.quantity <= 0 then 1 else a.quantity end) * p.price as decimal(29,2)) as revenue
from line_arrivals a join o on a.order_id = o.id join p on a.product_id = p.product_id
"""

STREAM_DAILY_REVENUE_SQL = f"""
select order_date, count(*) as arrivals, cast(sum(quantity) as bigint) as items,
  cast(sum(revenue) as decimal(38,2)) as revenue
from ({STREAM_LINE_REVENUE_SQL}) x group by order_date
"""
