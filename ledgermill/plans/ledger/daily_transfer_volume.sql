WITH ledger AS (
    SELECT t.block_timestamp, CAST(if(c.is_erc721, 200, 10) AS BIGINT) AS transfer_type,
           t.token_address AS asset, t.to_address, t.value AS amount
    FROM chain_token_transfers t LEFT JOIN chain_contracts c ON c.address = t.token_address
    UNION ALL
    SELECT block_timestamp, 1, NULL, to_address, CAST(value AS VARCHAR)
    FROM chain_transactions WHERE value > 0
    UNION ALL
    SELECT block_timestamp, 2, NULL, to_address, CAST(value AS VARCHAR)
    FROM chain_traces
    WHERE value > 0 AND call_type <> 'delegatecall'
      AND from_address IS NOT NULL AND to_address IS NOT NULL
    UNION ALL
    SELECT timestamp, 3, NULL, w.address, w.amount
    FROM (SELECT *, unnest(withdrawals) AS w FROM chain_blocks)
)
SELECT CAST(block_timestamp AS DATE) AS ds, transfer_type,
       coalesce(asset, '0x' || repeat('0', 40)) AS contract_address,
       count(*) AS transfers, count(DISTINCT to_address) AS receivers,
       sum(if(transfer_type = 200, 1,
           CASE WHEN regexp_full_match(amount,
                                       ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND abs(TRY_CAST(amount AS DOUBLE)) <= 5.7896044618658097e38
                THEN TRY_CAST(amount AS DOUBLE) / 1e6 END)) AS total_quantity
FROM ledger
GROUP BY ALL
