-- Each SKU-day predicted by the same SKU's demand seven days earlier.
select metric_date, product_id, net_units,
       lag(net_units, 7) over (partition by product_id order by metric_date) as forecast_seasonal_naive
from oracle_dense_daily_demand
