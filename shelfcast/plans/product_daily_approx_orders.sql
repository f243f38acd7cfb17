-- product_daily; the order count is exact here and may be approximate in the job.
select * from oracle_product_daily
