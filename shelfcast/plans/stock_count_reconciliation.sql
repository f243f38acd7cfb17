-- Each interval between two counts with the movements that fall into it.
with counted as (
  select product_id, snapshot_date, max(on_hand_qty) as qty from fact_inventory_snapshot group by all
), gap as (
  select *, lag(snapshot_date) over w as previous_date, lag(qty) over w as opening_qty
  from counted window w as (partition by product_id order by snapshot_date)
), moved as (
  select product_id, received_date as day, coalesce(quantity, 0) as came, 0 as went from (select distinct * from fact_purchase_order) where received_date is not null
  union all
  select product_id, day, 0, quantity - returned_qty from (select distinct * from fact_order_line)
  join (select order_id, min(order_date) as day from fact_order group by order_id) using (order_id) where day is not null
), summed as (
  select g.product_id, snapshot_date, previous_date, opening_qty, qty, coalesce(sum(came), 0)::bigint as received_units, coalesce(sum(went), 0)::bigint as sold_units
  from gap g left join moved m on m.product_id = g.product_id and m.day > previous_date and m.day <= snapshot_date
  where previous_date is not null group by all
)
select product_id, snapshot_date, previous_date, opening_qty, received_units, sold_units, opening_qty + received_units - sold_units as expected_qty,
       qty as counted_qty, qty - (opening_qty + received_units - sold_units) as difference_units,
       (qty - (opening_qty + received_units - sold_units)) * unit_cost_minor as difference_value_minor
from summed join (select distinct product_id, unit_cost_minor from dim_product) using (product_id)
