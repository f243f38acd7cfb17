-- Each SKU's newest stock count; ties on the date go to the higher figures, null lowest.
select snapshot_date, product_id, on_hand_qty, on_order_qty, reorder_point_qty, safety_stock_qty
from (
    select *, row_number() over (
        partition by product_id
        order by snapshot_date desc, on_hand_qty desc nulls last, on_order_qty desc nulls last,
                 reorder_point_qty desc nulls last, safety_stock_qty desc nulls last) as rn
    from fact_inventory_snapshot
)
where rn = 1
