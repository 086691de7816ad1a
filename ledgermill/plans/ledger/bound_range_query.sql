WITH sources AS (
    SELECT 'chain_transactions' AS table_name, block_number, block_timestamp FROM chain_transactions
    UNION ALL
    SELECT 'chain_token_transfers', block_number, block_timestamp FROM chain_token_transfers
    UNION ALL
    SELECT 'chain_traces', block_number, block_timestamp FROM chain_traces
)
SELECT table_name, CAST(block_timestamp AS DATE) AS ds, count(*) AS row_count,
       count(DISTINCT block_number) AS block_count,
       min(block_timestamp) AS first_ts, max(block_timestamp) AS last_ts
FROM sources
WHERE ds BETWEEN '2023-12-17' AND '2023-12-18'
GROUP BY ALL
