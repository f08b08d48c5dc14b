WITH prepared AS MATERIALIZED (
    SELECT 'balance' AS feed, shard, obj_id0, rec_id2, rec_id FROM ${prepare_balances}
    UNION ALL
    SELECT 'accumulator', shard, obj_id0, rec_id2, rec_id FROM ${prepare_accumulators}
), lines AS MATERIALIZED (
    SELECT 'sub_chunk' AS kind, * FROM prepared
    UNION ALL
    SELECT DISTINCT 'header_chunk', * REPLACE (0 AS rec_id) FROM prepared
), at_start AS MATERIALIZED (
    SELECT 'sub_chunk' AS kind, obj_id0, rec_id2, rec_id FROM sub_balances
    UNION
    SELECT 'header_chunk', obj_id0, rec_id, 0 FROM balance_headers
), taken AS (
    SELECT 'balance' AS feed, * FROM at_start
    UNION
    SELECT 'accumulator', kind, obj_id0, if(rec_id2 = 765, 764, rec_id2),
           if(rec_id2 = 765 AND kind = 'sub_chunk', rec_id + 999, rec_id)
    FROM (FROM at_start
          UNION SELECT kind, obj_id0, rec_id2, rec_id FROM lines WHERE feed = 'balance')
), vetted AS (
    SELECT lines.*, taken.feed IS NULL AND rec_id2 IS NOT NULL AND row_number() OVER (
               PARTITION BY feed, kind, obj_id0, rec_id2, rec_id ORDER BY shard) = 1 AS loads
    FROM lines LEFT JOIN taken USING (feed, kind, obj_id0, rec_id2, rec_id)
)
SELECT feed, kind, shard, count(*) AS records, count(*) FILTER (loads) AS loaded,
       records - loaded AS failed, 0::BIGINT AS skipped
FROM vetted GROUP BY feed, kind, shard
