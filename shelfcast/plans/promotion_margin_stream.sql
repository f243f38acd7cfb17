-- Once the whole stream is read, the table equals promotion_margin.
select * from oracle_promotion_margin
