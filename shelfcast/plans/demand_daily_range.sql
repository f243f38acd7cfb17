-- The last 14 days of the dense demand history, with statistics of the full history.
select *
from oracle_demand_daily
where metric_date >= (select max(order_date) - interval 13 day from fact_order)
