-- Once the whole stream is read, the table equals latest_inventory_snapshot.
select * from oracle_latest_inventory_snapshot
