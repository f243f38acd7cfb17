-- Rows with a null in each required column.
select 'dim_supplier' as table_name, 'supplier_id not null' as constraint_name, cast(count(*) filter (where supplier_id is null) as bigint) as violations from dim_supplier
union all
select 'dim_supplier' as table_name, 'supplier_name not null' as constraint_name, cast(count(*) filter (where supplier_name is null) as bigint) as violations from dim_supplier
union all
select 'dim_supplier' as table_name, 'lead_time_days not null' as constraint_name, cast(count(*) filter (where lead_time_days is null) as bigint) as violations from dim_supplier
union all
select 'dim_product' as table_name, 'product_id not null' as constraint_name, cast(count(*) filter (where product_id is null) as bigint) as violations from dim_product
union all
select 'dim_product' as table_name, 'product_name not null' as constraint_name, cast(count(*) filter (where product_name is null) as bigint) as violations from dim_product
union all
select 'dim_product' as table_name, 'category not null' as constraint_name, cast(count(*) filter (where category is null) as bigint) as violations from dim_product
union all
select 'dim_product' as table_name, 'supplier_id not null' as constraint_name, cast(count(*) filter (where supplier_id is null) as bigint) as violations from dim_product
union all
select 'dim_product' as table_name, 'unit_cost_minor not null' as constraint_name, cast(count(*) filter (where unit_cost_minor is null) as bigint) as violations from dim_product
union all
select 'dim_product' as table_name, 'list_price_minor not null' as constraint_name, cast(count(*) filter (where list_price_minor is null) as bigint) as violations from dim_product
union all
select 'fact_order' as table_name, 'order_id not null' as constraint_name, cast(count(*) filter (where order_id is null) as bigint) as violations from fact_order
union all
select 'fact_order' as table_name, 'order_date not null' as constraint_name, cast(count(*) filter (where order_date is null) as bigint) as violations from fact_order
union all
select 'fact_order' as table_name, 'customer_id not null' as constraint_name, cast(count(*) filter (where customer_id is null) as bigint) as violations from fact_order
union all
select 'fact_order_line' as table_name, 'order_id not null' as constraint_name, cast(count(*) filter (where order_id is null) as bigint) as violations from fact_order_line
union all
select 'fact_order_line' as table_name, 'line_no not null' as constraint_name, cast(count(*) filter (where line_no is null) as bigint) as violations from fact_order_line
union all
select 'fact_order_line' as table_name, 'product_id not null' as constraint_name, cast(count(*) filter (where product_id is null) as bigint) as violations from fact_order_line
union all
select 'fact_order_line' as table_name, 'quantity not null' as constraint_name, cast(count(*) filter (where quantity is null) as bigint) as violations from fact_order_line
union all
select 'fact_order_line' as table_name, 'returned_qty not null' as constraint_name, cast(count(*) filter (where returned_qty is null) as bigint) as violations from fact_order_line
union all
select 'fact_order_line' as table_name, 'unit_price_minor not null' as constraint_name, cast(count(*) filter (where unit_price_minor is null) as bigint) as violations from fact_order_line
union all
select 'fact_order_line' as table_name, 'unit_cost_minor not null' as constraint_name, cast(count(*) filter (where unit_cost_minor is null) as bigint) as violations from fact_order_line
union all
select 'fact_inventory_snapshot' as table_name, 'snapshot_date not null' as constraint_name, cast(count(*) filter (where snapshot_date is null) as bigint) as violations from fact_inventory_snapshot
union all
select 'fact_inventory_snapshot' as table_name, 'product_id not null' as constraint_name, cast(count(*) filter (where product_id is null) as bigint) as violations from fact_inventory_snapshot
union all
select 'fact_inventory_snapshot' as table_name, 'on_hand_qty not null' as constraint_name, cast(count(*) filter (where on_hand_qty is null) as bigint) as violations from fact_inventory_snapshot
union all
select 'fact_inventory_snapshot' as table_name, 'on_order_qty not null' as constraint_name, cast(count(*) filter (where on_order_qty is null) as bigint) as violations from fact_inventory_snapshot
union all
select 'fact_inventory_snapshot' as table_name, 'reorder_point_qty not null' as constraint_name, cast(count(*) filter (where reorder_point_qty is null) as bigint) as violations from fact_inventory_snapshot
union all
select 'fact_inventory_snapshot' as table_name, 'safety_stock_qty not null' as constraint_name, cast(count(*) filter (where safety_stock_qty is null) as bigint) as violations from fact_inventory_snapshot
union all
select 'fact_purchase_order' as table_name, 'purchase_order_id not null' as constraint_name, cast(count(*) filter (where purchase_order_id is null) as bigint) as violations from fact_purchase_order
union all
select 'fact_purchase_order' as table_name, 'supplier_id not null' as constraint_name, cast(count(*) filter (where supplier_id is null) as bigint) as violations from fact_purchase_order
union all
select 'fact_purchase_order' as table_name, 'product_id not null' as constraint_name, cast(count(*) filter (where product_id is null) as bigint) as violations from fact_purchase_order
union all
select 'fact_purchase_order' as table_name, 'ordered_date not null' as constraint_name, cast(count(*) filter (where ordered_date is null) as bigint) as violations from fact_purchase_order
union all
select 'fact_purchase_order' as table_name, 'expected_date not null' as constraint_name, cast(count(*) filter (where expected_date is null) as bigint) as violations from fact_purchase_order
union all
select 'fact_purchase_order' as table_name, 'quantity not null' as constraint_name, cast(count(*) filter (where quantity is null) as bigint) as violations from fact_purchase_order
