-- The column id is random, and is left out.
SELECT hash AS txn_hash, block_hash, CAST(1 AS BIGINT) AS transfer_type,
       CAST(0 AS BIGINT) AS ref_index, block_number,
       CAST(floor(epoch(block_timestamp)) AS BIGINT) AS txn_ts,
       '0x' || repeat('0', 40) AS contract_address, from_address, to_address, '0' AS token_id,
       CAST(value AS DOUBLE) / 1e6 AS quantity, '0x' || repeat('0', 40) AS operator_address
FROM chain_transactions
WHERE value > 0
