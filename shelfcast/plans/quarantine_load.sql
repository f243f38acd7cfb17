-- Per table: rows read, exact repeats removed, and the accepted / rejected split.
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
    from fact_purchase_order_k k)
select table_name, cast(rows_read as bigint) as rows_read, cast(rows_repeated as bigint) as rows_repeated, cast(rows_accepted as bigint) as rows_accepted, cast(rows_rejected as bigint) as rows_rejected from (select 'dim_supplier' as table_name,
       (select count(*) from dim_supplier) as rows_read,
       (select count(*) from dim_supplier) - (select count(*) from dim_supplier_d) as rows_repeated,
       (select count(*) from dim_supplier_c where reason = 'accepted') as rows_accepted,
       (select count(*) from dim_supplier_c where reason <> 'accepted') as rows_rejected)
union all
select table_name, cast(rows_read as bigint) as rows_read, cast(rows_repeated as bigint) as rows_repeated, cast(rows_accepted as bigint) as rows_accepted, cast(rows_rejected as bigint) as rows_rejected from (select 'dim_product' as table_name,
       (select count(*) from dim_product) as rows_read,
       (select count(*) from dim_product) - (select count(*) from dim_product_d) as rows_repeated,
       (select count(*) from dim_product_c where reason = 'accepted') as rows_accepted,
       (select count(*) from dim_product_c where reason <> 'accepted') as rows_rejected)
union all
select table_name, cast(rows_read as bigint) as rows_read, cast(rows_repeated as bigint) as rows_repeated, cast(rows_accepted as bigint) as rows_accepted, cast(rows_rejected as bigint) as rows_rejected from (select 'fact_order' as table_name,
       (select count(*) from fact_order) as rows_read,
       (select count(*) from fact_order) - (select count(*) from fact_order_d) as rows_repeated,
       (select count(*) from fact_order_c where reason = 'accepted') as rows_accepted,
       (select count(*) from fact_order_c where reason <> 'accepted') as rows_rejected)
union all
select table_name, cast(rows_read as bigint) as rows_read, cast(rows_repeated as bigint) as rows_repeated, cast(rows_accepted as bigint) as rows_accepted, cast(rows_rejected as bigint) as rows_rejected from (select 'fact_order_line' as table_name,
       (select count(*) from fact_order_line) as rows_read,
       (select count(*) from fact_order_line) - (select count(*) from fact_order_line_d) as rows_repeated,
       (select count(*) from fact_order_line_c where reason = 'accepted') as rows_accepted,
       (select count(*) from fact_order_line_c where reason <> 'accepted') as rows_rejected)
union all
select table_name, cast(rows_read as bigint) as rows_read, cast(rows_repeated as bigint) as rows_repeated, cast(rows_accepted as bigint) as rows_accepted, cast(rows_rejected as bigint) as rows_rejected from (select 'fact_inventory_snapshot' as table_name,
       (select count(*) from fact_inventory_snapshot) as rows_read,
       (select count(*) from fact_inventory_snapshot) - (select count(*) from fact_inventory_snapshot_d) as rows_repeated,
       (select count(*) from fact_inventory_snapshot_c where reason = 'accepted') as rows_accepted,
       (select count(*) from fact_inventory_snapshot_c where reason <> 'accepted') as rows_rejected)
union all
select table_name, cast(rows_read as bigint) as rows_read, cast(rows_repeated as bigint) as rows_repeated, cast(rows_accepted as bigint) as rows_accepted, cast(rows_rejected as bigint) as rows_rejected from (select 'fact_purchase_order' as table_name,
       (select count(*) from fact_purchase_order) as rows_read,
       (select count(*) from fact_purchase_order) - (select count(*) from fact_purchase_order_d) as rows_repeated,
       (select count(*) from fact_purchase_order_c where reason = 'accepted') as rows_accepted,
       (select count(*) from fact_purchase_order_c where reason <> 'accepted') as rows_rejected)
