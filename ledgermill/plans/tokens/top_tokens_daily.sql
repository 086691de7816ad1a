WITH counts AS (
    SELECT CAST(block_timestamp AS DATE) AS ds, token_address, count(*) AS transfers
    FROM (SELECT DISTINCT * FROM chain_token_transfers)
    GROUP BY ALL
)
SELECT c.ds,
       row_number() OVER (PARTITION BY c.ds ORDER BY c.transfers DESC, c.token_address) AS place,
       c.token_address, c.transfers,
       c.transfers / sum(c.transfers) OVER (PARTITION BY c.ds) AS day_share,
       coalesce(p.transfers, 0) AS previous_transfers
FROM counts c
LEFT JOIN counts p ON p.token_address = c.token_address AND p.ds = c.ds - 1
QUALIFY place <= 10
