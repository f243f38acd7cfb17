-- After merging the last tenth of the lines, the stored table equals product_daily.
select * from oracle_product_daily
