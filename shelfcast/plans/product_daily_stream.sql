-- Once the whole stream is read, the table equals product_daily.
select * from oracle_product_daily
