-- Rows written per table: every row as read.
select table_name, row_count as rows_written from oracle_load_tables
