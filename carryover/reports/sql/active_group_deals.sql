SELECT DISTINCT poid_id0 AS obj_id0, entry_name AS deal_name
FROM balance_groups JOIN (SELECT DISTINCT * FROM purchases) USING (account_obj_id0)
JOIN catalog_entries ON kind = 'deal' AND entry_id = deal_obj_id0
WHERE poid_db >= 1 AND status = 1
