-- Pairs of catalogue products in the same known order, at least ten times.
with basket as (
  select distinct order_id, product_id from fact_order_line
  where order_id in (select order_id from fact_order) and product_id in (select product_id from dim_product)
), single as (select product_id, count(*) as n from basket group by product_id)
select a.product_id as product_a, b.product_id as product_b, count(*) as baskets_together,
       any_value(sa.n) as baskets_a, any_value(sb.n) as baskets_b,
       count(*) / any_value(sa.n)::double as confidence_a_to_b, count(*) / any_value(sb.n)::double as confidence_b_to_a,
       count(*)::double * (select count(distinct order_id) from basket) / (any_value(sa.n)::double * any_value(sb.n)) as affinity_ratio
from basket a join basket b on a.order_id = b.order_id and a.product_id < b.product_id
join single sa on sa.product_id = a.product_id join single sb on sb.product_id = b.product_id
group by 1, 2 having count(*) >= 10
