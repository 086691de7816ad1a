WITH ledger AS (
    SELECT t.block_timestamp, CAST(if(c.is_erc721, 200, 10) AS BIGINT) AS transfer_type,
           t.to_address
    FROM chain_token_transfers t LEFT JOIN chain_contracts c ON c.address = t.token_address
    UNION ALL
    SELECT block_timestamp, 1, to_address
    FROM chain_transactions WHERE value > 0
    UNION ALL
    SELECT block_timestamp, 2, to_address
    FROM chain_traces
    WHERE value > 0 AND call_type <> 'delegatecall'
      AND from_address IS NOT NULL AND to_address IS NOT NULL
    UNION ALL
    SELECT timestamp, 3, w.address
    FROM (SELECT *, unnest(withdrawals) AS w FROM chain_blocks)
)
SELECT 'all_transfers' AS target, transfer_type, count(*) AS row_count,
       count(DISTINCT to_address) AS addresses
FROM ledger
WHERE CAST(block_timestamp AS DATE) = '2023-12-20'
GROUP BY transfer_type
UNION ALL
SELECT 'balances', 0, count(*), count(DISTINCT address) FROM chain_balances HAVING count(*) > 0
