-- Rows read per table, and rows written only when no constraint is violated.
select r.table_name, r.row_count as rows_read,
       cast(case when (select sum(violations) from oracle_data_quality_report) = 0 then r.row_count else 0 end as bigint)
           as rows_written
from oracle_load_tables r
