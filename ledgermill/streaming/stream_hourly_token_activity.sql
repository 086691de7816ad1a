SELECT token_address, date_trunc('hour', block_timestamp) AS hour_start, count(*) AS transfers,
       count(*) FILTER (from_address = '0x' || repeat('0', 40)) AS mints,
       count(*) FILTER (to_address = '0x' || repeat('0', 40)) AS burns,
       max(block_number) AS last_block
FROM (SELECT DISTINCT * FROM chain_token_transfers)
GROUP BY ALL
