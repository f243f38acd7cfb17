-- Final-week SKU-days both baselines can predict, one row per baseline.
select metric_date, product_id, category, net_units, baseline, prediction
from (
    select d.metric_date, d.product_id, d.category, d.net_units,
           d.forecast_7d_mean as trailing,
           cast(lag(d.net_units, 7) over (partition by d.product_id order by d.metric_date) as double) as seasonal,
           d.forecast_history_days
    from oracle_demand_daily d
) h
cross join (values ('trailing_mean_7d'), ('seasonal_naive_7d')) b(baseline)
cross join lateral (select case when b.baseline = 'trailing_mean_7d' then h.trailing else h.seasonal end as prediction)
where h.metric_date >= (select max(metric_date) - interval 6 day from oracle_demand_daily)
  and h.forecast_history_days = 7
  and h.seasonal is not null
