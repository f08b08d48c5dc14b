SELECT kind, legacy_key, count(*) AS n_owners, count(DISTINCT access_code) AS n_spellings,
       list_sort(list_distinct(list(obj_id0))) AS group_ids
FROM ${keyed_owners} WHERE legacy_key IS NOT NULL GROUP BY kind, legacy_key HAVING count(*) > 1
