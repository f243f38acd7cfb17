-- Open purchase-order units per SKU and how overdue they are, beside the latest stock count.
with current_po as (
    select purchase_order_id, max(product_id) as product_id, max(expected_date) as expected_date,
           max(received_date) as received_date, max(quantity) as quantity
    from fact_purchase_order
    group by purchase_order_id
),
as_of as (select max(snapshot_date) as as_of_date from fact_inventory_snapshot),
per_product as (
    select c.product_id, a.as_of_date,
           cast(count(*) as bigint) as open_orders,
           cast(sum(c.quantity) as bigint) as open_units,
           cast(count(*) filter (where c.expected_date < a.as_of_date) as bigint) as overdue_orders,
           cast(coalesce(sum(c.quantity) filter (where c.expected_date < a.as_of_date), 0) as bigint) as overdue_units,
           min(c.expected_date) as oldest_expected_date
    from current_po c cross join as_of a
    where c.received_date is null
    group by c.product_id, a.as_of_date
)
select p.product_id, d.product_name, d.supplier_id, p.as_of_date, p.open_orders, p.open_units,
       p.overdue_orders, p.overdue_units, p.oldest_expected_date,
       cast(greatest(p.as_of_date - p.oldest_expected_date, 0) as integer) as max_days_overdue,
       s.on_hand_qty, s.on_order_qty
from per_product p
join dim_product d on d.product_id = p.product_id
left join oracle_latest_inventory_snapshot s on s.product_id = p.product_id
