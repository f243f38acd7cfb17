-- Replenishment over the rows that pass every constraint (the accepted rows of the quarantine).
with dim_supplier_d as (select distinct * from dim_supplier),
dim_supplier_v as (select *, (supplier_id is not null and supplier_name is not null and lead_time_days is not null and coalesce(lead_time_days > 0, true)) as _valid from dim_supplier_d),
dim_supplier_k as (select *, count(case when _valid then 1 end) over (partition by supplier_id) as _key_rows from dim_supplier_v),
dim_supplier_c as (
    select k.*, case when not k._valid then 'rule'
             when k._key_rows > 1 then 'key'
             else 'accepted' end as reason
    from dim_supplier_k k),
dim_product_d as (select distinct * from dim_product),
dim_product_v as (select *, (product_id is not null and product_name is not null and category is not null and supplier_id is not null and unit_cost_minor is not null and list_price_minor is not null and coalesce(unit_cost_minor > 0, true) and coalesce(list_price_minor > unit_cost_minor, true)) as _valid from dim_product_d),
dim_product_k as (select *, count(case when _valid then 1 end) over (partition by product_id) as _key_rows from dim_product_v),
dim_product_c as (
    select k.*, case when not k._valid then 'rule'
             when k._key_rows > 1 then 'key'
             when not exists (select 1 from dim_supplier_c p where p.reason = 'accepted' and p.supplier_id = k.supplier_id) then 'reference'
             else 'accepted' end as reason
    from dim_product_k k),
fact_order_d as (select distinct * from fact_order),
fact_order_v as (select *, (order_id is not null and order_date is not null and customer_id is not null) as _valid from fact_order_d),
fact_order_k as (select *, count(case when _valid then 1 end) over (partition by order_id) as _key_rows from fact_order_v),
fact_order_c as (
    select k.*, case when not k._valid then 'rule'
             when k._key_rows > 1 then 'key'
             else 'accepted' end as reason
    from fact_order_k k),
fact_order_line_d as (select distinct * from fact_order_line),
fact_order_line_v as (select *, (order_id is not null and line_no is not null and product_id is not null and quantity is not null and returned_qty is not null and unit_price_minor is not null and unit_cost_minor is not null and coalesce(line_no > 0, true) and coalesce(quantity > 0, true) and coalesce(returned_qty between 0 and quantity, true) and coalesce(unit_price_minor > 0, true) and coalesce(unit_cost_minor > 0, true)) as _valid from fact_order_line_d),
fact_order_line_k as (select *, count(case when _valid then 1 end) over (partition by order_id, line_no) as _key_rows from fact_order_line_v),
fact_order_line_c as (
    select k.*, case when not k._valid then 'rule'
             when k._key_rows > 1 then 'key'
             when not exists (select 1 from fact_order_c p where p.reason = 'accepted' and p.order_id = k.order_id) or not exists (select 1 from dim_product_c p where p.reason = 'accepted' and p.product_id = k.product_id) then 'reference'
             else 'accepted' end as reason
    from fact_order_line_k k),
fact_inventory_snapshot_d as (select distinct * from fact_inventory_snapshot),
fact_inventory_snapshot_v as (select *, (snapshot_date is not null and product_id is not null and on_hand_qty is not null and on_order_qty is not null and reorder_point_qty is not null and safety_stock_qty is not null and coalesce(on_hand_qty >= 0, true) and coalesce(on_order_qty >= 0, true) and coalesce(reorder_point_qty >= 0, true) and coalesce(safety_stock_qty >= 0, true)) as _valid from fact_inventory_snapshot_d),
fact_inventory_snapshot_k as (select *, count(case when _valid then 1 end) over (partition by snapshot_date, product_id) as _key_rows from fact_inventory_snapshot_v),
fact_inventory_snapshot_c as (
    select k.*, case when not k._valid then 'rule'
             when k._key_rows > 1 then 'key'
             when not exists (select 1 from dim_product_c p where p.reason = 'accepted' and p.product_id = k.product_id) then 'reference'
             else 'accepted' end as reason
    from fact_inventory_snapshot_k k),
fact_purchase_order_d as (select distinct * from fact_purchase_order),
fact_purchase_order_v as (select *, (purchase_order_id is not null and supplier_id is not null and product_id is not null and ordered_date is not null and expected_date is not null and quantity is not null and coalesce(quantity > 0, true) and coalesce(expected_date >= ordered_date, true) and coalesce(received_date >= ordered_date, true)) as _valid from fact_purchase_order_d),
fact_purchase_order_k as (select *, count(case when _valid then 1 end) over (partition by purchase_order_id) as _key_rows from fact_purchase_order_v),
fact_purchase_order_c as (
    select k.*, case when not k._valid then 'rule'
             when k._key_rows > 1 then 'key'
             when not exists (select 1 from dim_supplier_c p where p.reason = 'accepted' and p.supplier_id = k.supplier_id) or not exists (select 1 from dim_product_c p where p.reason = 'accepted' and p.product_id = k.product_id) then 'reference'
             else 'accepted' end as reason
    from fact_purchase_order_k k),
acc_dim_supplier as (select supplier_id, supplier_name, lead_time_days from dim_supplier_c where reason = 'accepted'),
acc_dim_product as (select product_id, product_name, category, supplier_id, unit_cost_minor, list_price_minor from dim_product_c where reason = 'accepted'),
acc_fact_order as (select order_id, order_date, customer_id, promotion_code from fact_order_c where reason = 'accepted'),
acc_fact_order_line as (select order_id, line_no, product_id, quantity, returned_qty, unit_price_minor, unit_cost_minor from fact_order_line_c where reason = 'accepted'),
acc_fact_inventory_snapshot as (select snapshot_date, product_id, on_hand_qty, on_order_qty, reorder_point_qty, safety_stock_qty from fact_inventory_snapshot_c where reason = 'accepted'),
acc_fact_purchase_order as (select purchase_order_id, supplier_id, product_id, ordered_date, expected_date, received_date, quantity from fact_purchase_order_c where reason = 'accepted'),
clean_latest_inventory_snapshot as (
select snapshot_date, product_id, on_hand_qty, on_order_qty, reorder_point_qty, safety_stock_qty
from (
    select *, row_number() over (
        partition by product_id
        order by snapshot_date desc, on_hand_qty desc nulls last, on_order_qty desc nulls last,
                 reorder_point_qty desc nulls last, safety_stock_qty desc nulls last) as rn
    from acc_fact_inventory_snapshot
)
where rn = 1
),
clean_dense_daily_demand as (
select d.metric_date, p.product_id, cast(coalesce(s.net_units, 0) as bigint) as net_units
from (
    select cast(unnest(generate_series(min(order_date), max(order_date), interval 1 day)) as date) as metric_date
    from acc_fact_order
    where order_date is not null
) d
cross join acc_dim_product p
left join (
    select o.order_date as metric_date, l.product_id, sum(l.quantity - l.returned_qty) as net_units
    from acc_fact_order_line l
    join acc_fact_order o on o.order_id = l.order_id
    group by 1, 2
) s on s.metric_date = d.metric_date and s.product_id = p.product_id
),
clean_trailing_demand_stats as (
select metric_date, product_id, net_units,
       avg(net_units) over w7 as forecast_7d_mean,
       stddev_samp(net_units) over w28 as demand_stddev_28d,
       cast(count(net_units) over w7 as bigint) as forecast_history_days,
       abs(net_units - avg(net_units) over w7) as absolute_forecast_error
from clean_dense_daily_demand
window w7 as (partition by product_id order by metric_date rows between 7 preceding and 1 preceding),
       w28 as (partition by product_id order by metric_date rows between 28 preceding and 1 preceding)
),
clean_demand_daily as (
select s.metric_date, s.product_id, p.product_name, p.category, p.supplier_id, s.net_units,
       s.forecast_7d_mean, s.demand_stddev_28d, s.forecast_history_days, s.absolute_forecast_error
from clean_trailing_demand_stats s
join acc_dim_product p on p.product_id = s.product_id
),
clean_asof_policy_demand as (
select product_id, snapshot_date, policy_demand_date, forecast_7d_mean, demand_stddev_28d, forecast_history_days
from (
    select s.product_id, s.snapshot_date, d.metric_date as policy_demand_date, d.forecast_7d_mean,
           d.demand_stddev_28d, d.forecast_history_days,
           row_number() over (partition by s.product_id order by d.metric_date desc) as rn
    from clean_latest_inventory_snapshot s
    join clean_demand_daily d on d.product_id = s.product_id and d.metric_date <= s.snapshot_date
)
where rn = 1
)
select snapshot_date, product_id, recommended_safety_stock_qty, recommended_reorder_point_qty,
       recommended_reorder_qty, recommended_action
from (
select * from (
select *,
       case when inventory_position_qty is null then 0
            else cast(greatest(recommended_reorder_point_qty - inventory_position_qty, 0) as integer) end
           as recommended_reorder_qty,
       case when on_hand_qty = 0 then 'stockout'
            when inventory_position_qty < recommended_reorder_point_qty then 'reorder'
            when on_hand_qty < recommended_safety_stock_qty then 'watch'
            else 'healthy' end as recommended_action
from (
    select s.snapshot_date, s.product_id, p.product_name, p.category, p.supplier_id, sup.supplier_name,
           sup.lead_time_days, s.on_hand_qty, s.on_order_qty, a.policy_demand_date,
           a.forecast_7d_mean as policy_demand_mean_7d, a.forecast_history_days as policy_history_days,
           coalesce(a.demand_stddev_28d, 0) as demand_stddev_28d,
           0.95::double as target_service_level, 1.645::double as service_level_z,
           cast(ceil(1.645 * coalesce(a.demand_stddev_28d, 0) * sqrt(sup.lead_time_days)) as integer)
               as recommended_safety_stock_qty,
           cast(ceil(a.forecast_7d_mean * sup.lead_time_days
                     + 1.645 * coalesce(a.demand_stddev_28d, 0) * sqrt(sup.lead_time_days)) as integer)
               as recommended_reorder_point_qty,
           s.on_hand_qty + s.on_order_qty as inventory_position_qty
    from clean_latest_inventory_snapshot s
    join acc_dim_product p on p.product_id = s.product_id
    join acc_dim_supplier sup on sup.supplier_id = p.supplier_id
    join clean_asof_policy_demand a on a.product_id = s.product_id
    where a.forecast_history_days = 7 and sup.lead_time_days >= 0
)
)
)
