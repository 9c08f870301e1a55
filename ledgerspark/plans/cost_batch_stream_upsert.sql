-- After the whole stream: the same store as upserting every batch in order.
SELECT * FROM ({{cost_table_upsert}})
