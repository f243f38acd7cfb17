-- Each SKU's latest snapshot with the last demand-history row on or before it.
select product_id, snapshot_date, policy_demand_date, forecast_7d_mean, demand_stddev_28d, forecast_history_days
from (
    select s.product_id, s.snapshot_date, d.metric_date as policy_demand_date, d.forecast_7d_mean,
           d.demand_stddev_28d, d.forecast_history_days,
           row_number() over (partition by s.product_id order by d.metric_date desc) as rn
    from oracle_latest_inventory_snapshot s
    join oracle_demand_daily d on d.product_id = s.product_id and d.metric_date <= s.snapshot_date
)
where rn = 1
