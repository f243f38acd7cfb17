-- Prior-only 7-day mean, 28-day sample deviation, history count and absolute error.
select metric_date, product_id, net_units,
       avg(net_units) over w7 as forecast_7d_mean,
       stddev_samp(net_units) over w28 as demand_stddev_28d,
       cast(count(net_units) over w7 as bigint) as forecast_history_days,
       abs(net_units - avg(net_units) over w7) as absolute_forecast_error
from oracle_dense_daily_demand
window w7 as (partition by product_id order by metric_date rows between 7 preceding and 1 preceding),
       w28 as (partition by product_id order by metric_date rows between 28 preceding and 1 preceding)
