-- Every catalogue product on every day from the first to the last order date, zero-filled.
select d.metric_date, p.product_id, cast(coalesce(s.net_units, 0) as bigint) as net_units
from (
    select cast(unnest(generate_series(min(order_date), max(order_date), interval 1 day)) as date) as metric_date
    from fact_order
    where order_date is not null
) d
cross join dim_product p
left join (
    select o.order_date as metric_date, l.product_id, sum(l.quantity - l.returned_qty) as net_units
    from fact_order_line l
    join fact_order o on o.order_id = l.order_id
    group by 1, 2
) s on s.metric_date = d.metric_date and s.product_id = p.product_id
