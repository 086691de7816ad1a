-- The column id is random, and is left out.
SELECT CAST(w.index AS VARCHAR) AS txn_hash, hash AS block_hash,
       CAST(3 AS BIGINT) AS transfer_type, w.index AS ref_index, number AS block_number,
       CAST(floor(epoch(timestamp)) AS BIGINT) AS txn_ts,
       '0x' || repeat('0', 40) AS contract_address, '0x' || repeat('0', 40) AS from_address,
       w.address AS to_address, '0' AS token_id, CAST(w.amount AS DOUBLE) / 1e6 AS quantity,
       '0x' || repeat('0', 40) AS operator_address
FROM (SELECT hash, number, timestamp, unnest(withdrawals) AS w FROM chain_blocks)
