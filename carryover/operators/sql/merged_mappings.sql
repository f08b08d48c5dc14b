-- Each listed code with its resource, and whether all its map rows agree on it.
SELECT feed, legacy_id, min(brm_id) AS brm_id, count(*) = 1 AS agreed
FROM (SELECT DISTINCT feed, legacy_id, brm_id FROM resource_map) GROUP BY ALL
