-- SKU count per recommended action, largest first.
select recommended_action, skus,
       cast(row_number() over (order by skus desc, recommended_action) as integer) as position
from (select recommended_action, cast(count(*) as bigint) as skus
      from oracle_replenishment_recommendation group by 1)
