-- Stored thresholds and action beside the computed ones.
select a.product_id, a.snapshot_date,
       a.reorder_point_qty as stored_reorder_point_qty, r.recommended_reorder_point_qty,
       a.safety_stock_qty as stored_safety_stock_qty, r.recommended_safety_stock_qty,
       a.inventory_action as stored_action, r.recommended_action,
       a.inventory_action = r.recommended_action as agree
from oracle_inventory_action a
join oracle_replenishment_recommendation r on r.product_id = a.product_id
