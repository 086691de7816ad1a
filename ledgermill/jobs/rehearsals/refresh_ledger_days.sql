WITH ledger AS (
    SELECT t.block_timestamp, CAST(if(c.is_erc721, 200, 10) AS BIGINT) AS transfer_type
    FROM chain_token_transfers t LEFT JOIN chain_contracts c ON c.address = t.token_address
    UNION ALL
    SELECT block_timestamp, 1
    FROM chain_transactions WHERE value > 0
    UNION ALL
    SELECT block_timestamp, 2
    FROM chain_traces
    WHERE value > 0 AND call_type <> 'delegatecall'
      AND from_address IS NOT NULL AND to_address IS NOT NULL
    UNION ALL
    SELECT timestamp, 3
    FROM (SELECT *, unnest(withdrawals) AS w FROM chain_blocks)
)
SELECT CAST(block_timestamp AS DATE) AS ds, transfer_type, count(*) AS row_count,
       count(*) AS id_count, CAST(if(ds < '2023-12-17', 1, 2) AS BIGINT) AS load_no
FROM ledger
WHERE ds BETWEEN '2018-01-01' AND '2100-01-01'
GROUP BY ds, transfer_type
