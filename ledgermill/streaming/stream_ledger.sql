WITH ledger AS (
    SELECT t.transaction_hash AS txn_hash,
           CAST(if(c.is_erc721, 200, 10) AS BIGINT) AS transfer_type, t.log_index AS ref_index,
           t.block_number, t.block_timestamp, t.to_address
    FROM chain_token_transfers t LEFT JOIN chain_contracts c ON c.address = t.token_address
    UNION ALL
    SELECT hash, 1, 0, block_number, block_timestamp, to_address
    FROM chain_transactions WHERE value > 0
    UNION ALL
    SELECT transaction_hash, 2, 0, block_number, block_timestamp, to_address
    FROM chain_traces
    WHERE value > 0 AND call_type <> 'delegatecall'
      AND from_address IS NOT NULL AND to_address IS NOT NULL
    UNION ALL
    SELECT CAST(w.index AS VARCHAR), 3, w.index, number, timestamp, w.address
    FROM (SELECT *, unnest(withdrawals) AS w FROM chain_blocks)
)
SELECT txn_hash, transfer_type, ref_index, block_number,
       CAST(floor(epoch(block_timestamp)) AS BIGINT) AS txn_ts, to_address
FROM ledger
