-- Child rows whose reference matches no parent key.
select 'dim_product' as table_name, 'supplier_id references dim_supplier' as constraint_name, cast(count(*) as bigint) as violations from dim_product c where c.supplier_id is not null and not exists (select 1 from dim_supplier p where p.supplier_id = c.supplier_id)
union all
select 'fact_order_line' as table_name, 'order_id references fact_order' as constraint_name, cast(count(*) as bigint) as violations from fact_order_line c where c.order_id is not null and not exists (select 1 from fact_order p where p.order_id = c.order_id)
union all
select 'fact_order_line' as table_name, 'product_id references dim_product' as constraint_name, cast(count(*) as bigint) as violations from fact_order_line c where c.product_id is not null and not exists (select 1 from dim_product p where p.product_id = c.product_id)
union all
select 'fact_inventory_snapshot' as table_name, 'product_id references dim_product' as constraint_name, cast(count(*) as bigint) as violations from fact_inventory_snapshot c where c.product_id is not null and not exists (select 1 from dim_product p where p.product_id = c.product_id)
union all
select 'fact_purchase_order' as table_name, 'supplier_id references dim_supplier' as constraint_name, cast(count(*) as bigint) as violations from fact_purchase_order c where c.supplier_id is not null and not exists (select 1 from dim_supplier p where p.supplier_id = c.supplier_id)
union all
select 'fact_purchase_order' as table_name, 'product_id references dim_product' as constraint_name, cast(count(*) as bigint) as violations from fact_purchase_order c where c.product_id is not null and not exists (select 1 from dim_product p where p.product_id = c.product_id)
