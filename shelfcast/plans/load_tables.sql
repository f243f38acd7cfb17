-- Rows read per table.
select 'dim_supplier' as table_name, cast(count(*) as bigint) as row_count from dim_supplier
union all select 'dim_product', count(*) from dim_product
union all select 'fact_order', count(*) from fact_order
union all select 'fact_order_line', count(*) from fact_order_line
union all select 'fact_inventory_snapshot', count(*) from fact_inventory_snapshot
union all select 'fact_purchase_order', count(*) from fact_purchase_order
