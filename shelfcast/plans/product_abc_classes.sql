-- Each product against the summed sales of all that sell more.
with sold as (
  select p.product_id, p.category, p.unit_cost_minor, coalesce(s.net, 0)::bigint as net
  from dim_product p left join (
    select product_id, sum((quantity - returned_qty)::bigint * unit_price_minor) as net
    from fact_order_line join fact_order using (order_id) where order_date is not null group by product_id
  ) s using (product_id)
), placed as (
  select *, coalesce(sum(net) over (order by net desc range between unbounded preceding and current row exclude group), 0)::double
    / nullif((select sum(net) from sold where net > 0), 0)::double as above
  from sold
)
select product_id, category, net as net_sales_minor, above as sales_share_above,
       case when net > 0 and above < 0.8 then 'A' when net > 0 and above < 0.95 then 'B' else 'C' end as abc_class,
       (select max(on_hand_qty) from fact_inventory_snapshot i where i.product_id = placed.product_id
          and snapshot_date = (select max(snapshot_date) from fact_inventory_snapshot j where j.product_id = placed.product_id))::bigint
         * unit_cost_minor as stock_value_minor
from placed
