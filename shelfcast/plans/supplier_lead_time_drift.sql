-- Supplier punctuality per month of ordering, with the change in on-time rate
-- against the supplier's previous month that has received orders.
with monthly as (
    select supplier_id, cast(date_trunc('month', ordered_date) as date) as order_month,
           cast(count(*) as bigint) as purchase_orders,
           cast(count(received_date) as bigint) as received_orders,
           avg(cast(received_date - ordered_date as double)) filter (where received_date is not null)
               as actual_lead_time_days,
           avg(case when received_date <= expected_date then 1.0 else 0.0 end)
               filter (where received_date is not null)::double as on_time_delivery_rate,
           cast(sum(quantity) as bigint) as units_ordered
    from fact_purchase_order
    where ordered_date is not null
    group by 1, 2
)
select m.supplier_id, s.supplier_name, m.order_month, s.lead_time_days as contracted_lead_time_days,
       m.purchase_orders, m.received_orders, m.actual_lead_time_days,
       m.actual_lead_time_days - s.lead_time_days as lead_time_gap_days,
       m.on_time_delivery_rate,
       m.on_time_delivery_rate - last_value(m.on_time_delivery_rate ignore nulls) over (
           partition by m.supplier_id order by m.order_month
           rows between unbounded preceding and 1 preceding) as on_time_rate_change,
       m.units_ordered
from monthly m
join dim_supplier s on s.supplier_id = m.supplier_id
