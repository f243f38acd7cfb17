-- Rows breaking each range and cross-column rule; a null result passes.
select 'dim_supplier' as table_name, 'lead_time_days > 0' as constraint_name, cast(count(*) filter (where not (lead_time_days > 0)) as bigint) as violations from dim_supplier
union all
select 'dim_product' as table_name, 'unit_cost_minor > 0' as constraint_name, cast(count(*) filter (where not (unit_cost_minor > 0)) as bigint) as violations from dim_product
union all
select 'dim_product' as table_name, 'list_price_minor > unit_cost_minor' as constraint_name, cast(count(*) filter (where not (list_price_minor > unit_cost_minor)) as bigint) as violations from dim_product
union all
select 'fact_order_line' as table_name, 'line_no > 0' as constraint_name, cast(count(*) filter (where not (line_no > 0)) as bigint) as violations from fact_order_line
union all
select 'fact_order_line' as table_name, 'quantity > 0' as constraint_name, cast(count(*) filter (where not (quantity > 0)) as bigint) as violations from fact_order_line
union all
select 'fact_order_line' as table_name, 'returned_qty between 0 and quantity' as constraint_name, cast(count(*) filter (where not (returned_qty between 0 and quantity)) as bigint) as violations from fact_order_line
union all
select 'fact_order_line' as table_name, 'unit_price_minor > 0' as constraint_name, cast(count(*) filter (where not (unit_price_minor > 0)) as bigint) as violations from fact_order_line
union all
select 'fact_order_line' as table_name, 'unit_cost_minor > 0' as constraint_name, cast(count(*) filter (where not (unit_cost_minor > 0)) as bigint) as violations from fact_order_line
union all
select 'fact_inventory_snapshot' as table_name, 'on_hand_qty >= 0' as constraint_name, cast(count(*) filter (where not (on_hand_qty >= 0)) as bigint) as violations from fact_inventory_snapshot
union all
select 'fact_inventory_snapshot' as table_name, 'on_order_qty >= 0' as constraint_name, cast(count(*) filter (where not (on_order_qty >= 0)) as bigint) as violations from fact_inventory_snapshot
union all
select 'fact_inventory_snapshot' as table_name, 'reorder_point_qty >= 0' as constraint_name, cast(count(*) filter (where not (reorder_point_qty >= 0)) as bigint) as violations from fact_inventory_snapshot
union all
select 'fact_inventory_snapshot' as table_name, 'safety_stock_qty >= 0' as constraint_name, cast(count(*) filter (where not (safety_stock_qty >= 0)) as bigint) as violations from fact_inventory_snapshot
union all
select 'fact_purchase_order' as table_name, 'quantity > 0' as constraint_name, cast(count(*) filter (where not (quantity > 0)) as bigint) as violations from fact_purchase_order
union all
select 'fact_purchase_order' as table_name, 'expected_date >= ordered_date' as constraint_name, cast(count(*) filter (where not (expected_date >= ordered_date)) as bigint) as violations from fact_purchase_order
union all
select 'fact_purchase_order' as table_name, 'received_date >= ordered_date' as constraint_name, cast(count(*) filter (where not (received_date >= ordered_date)) as bigint) as violations from fact_purchase_order
