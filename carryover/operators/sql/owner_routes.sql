-- The owners whose group exists.
SELECT feed, legacy_key, obj_id0 FROM ${keyed_owners} JOIN balance_groups ON poid_id0 = obj_id0
