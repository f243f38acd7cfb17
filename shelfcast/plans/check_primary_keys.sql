-- Rows in excess of one per declared key value.
select 'dim_supplier' as table_name, 'primary key (supplier_id)' as constraint_name, cast((select count(*) from dim_supplier where supplier_id is not null) - (select count(*) from (select distinct supplier_id from dim_supplier where supplier_id is not null)) as bigint) as violations
union all
select 'dim_product' as table_name, 'primary key (product_id)' as constraint_name, cast((select count(*) from dim_product where product_id is not null) - (select count(*) from (select distinct product_id from dim_product where product_id is not null)) as bigint) as violations
union all
select 'fact_order' as table_name, 'primary key (order_id)' as constraint_name, cast((select count(*) from fact_order where order_id is not null) - (select count(*) from (select distinct order_id from fact_order where order_id is not null)) as bigint) as violations
union all
select 'fact_order_line' as table_name, 'primary key (order_id, line_no)' as constraint_name, cast((select count(*) from fact_order_line where order_id is not null and line_no is not null) - (select count(*) from (select distinct order_id, line_no from fact_order_line where order_id is not null and line_no is not null)) as bigint) as violations
union all
select 'fact_inventory_snapshot' as table_name, 'primary key (snapshot_date, product_id)' as constraint_name, cast((select count(*) from fact_inventory_snapshot where snapshot_date is not null and product_id is not null) - (select count(*) from (select distinct snapshot_date, product_id from fact_inventory_snapshot where snapshot_date is not null and product_id is not null)) as bigint) as violations
union all
select 'fact_purchase_order' as table_name, 'primary key (purchase_order_id)' as constraint_name, cast((select count(*) from fact_purchase_order where purchase_order_id is not null) - (select count(*) from (select distinct purchase_order_id from fact_purchase_order where purchase_order_id is not null)) as bigint) as violations
