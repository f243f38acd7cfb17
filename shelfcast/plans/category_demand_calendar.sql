-- Dense daily net units per category with prior-only 7-day mean and 28-day deviation.
with days as (
    select cast(unnest(generate_series(min(order_date), max(order_date), interval 1 day)) as date) as metric_date
    from fact_order where order_date is not null
),
cats as (select distinct category from dim_product),
sales as (
    select o.order_date as metric_date, p.category, sum(l.quantity - l.returned_qty) as net_units
    from fact_order_line l
    join fact_order o on o.order_id = l.order_id
    join dim_product p on p.product_id = l.product_id
    where o.order_date is not null
    group by 1, 2
),
series as (
    select d.metric_date, c.category, cast(coalesce(s.net_units, 0) as bigint) as net_units
    from days d cross join cats c
    left join sales s on s.metric_date = d.metric_date and s.category = c.category
)
select metric_date, category, net_units,
       avg(net_units) over w7 as forecast_7d_mean,
       stddev_samp(net_units) over w28 as demand_stddev_28d,
       cast(count(net_units) over w7 as bigint) as forecast_history_days
from series
window w7 as (partition by category order by metric_date rows between 7 preceding and 1 preceding),
       w28 as (partition by category order by metric_date rows between 28 preceding and 1 preceding)
