-- The column id is random, and is left out.
SELECT t.transaction_hash AS txn_hash, t.block_hash,
       CAST(if(c.is_erc721, 200, 10) AS BIGINT) AS transfer_type, t.log_index AS ref_index,
       t.block_number, CAST(floor(epoch(t.block_timestamp)) AS BIGINT) AS txn_ts,
       t.token_address AS contract_address, t.from_address, t.to_address,
       if(c.is_erc721, t.value, '0') AS token_id,
       if(c.is_erc721, 1,
          CASE WHEN regexp_full_match(t.value,
                                      ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND abs(TRY_CAST(t.value AS DOUBLE)) <= 5.7896044618658097e38
               THEN TRY_CAST(t.value AS DOUBLE) / 1e6 END) AS quantity,
       '0x' || repeat('0', 40) AS operator_address
FROM chain_token_transfers t
LEFT JOIN chain_contracts c ON c.address = t.token_address
UNION ALL
SELECT hash AS txn_hash, block_hash, CAST(1 AS BIGINT) AS transfer_type,
       CAST(0 AS BIGINT) AS ref_index, block_number,
       CAST(floor(epoch(block_timestamp)) AS BIGINT) AS txn_ts,
       '0x' || repeat('0', 40) AS contract_address, from_address, to_address, '0' AS token_id,
       CAST(value AS DOUBLE) / 1e6 AS quantity, '0x' || repeat('0', 40) AS operator_address
FROM chain_transactions
WHERE value > 0
UNION ALL
SELECT transaction_hash AS txn_hash, block_hash, CAST(2 AS BIGINT) AS transfer_type,
       CAST(0 AS BIGINT) AS ref_index, block_number,
       CAST(floor(epoch(block_timestamp)) AS BIGINT) AS txn_ts,
       '0x' || repeat('0', 40) AS contract_address, from_address, to_address, '0' AS token_id,
       CAST(value AS DOUBLE) / 1e6 AS quantity, '0x' || repeat('0', 40) AS operator_address
FROM chain_traces
WHERE value > 0 AND call_type <> 'delegatecall'
  AND from_address IS NOT NULL AND to_address IS NOT NULL
UNION ALL
SELECT CAST(w.index AS VARCHAR) AS txn_hash, hash AS block_hash,
       CAST(3 AS BIGINT) AS transfer_type, w.index AS ref_index, number AS block_number,
       CAST(floor(epoch(timestamp)) AS BIGINT) AS txn_ts,
       '0x' || repeat('0', 40) AS contract_address, '0x' || repeat('0', 40) AS from_address,
       w.address AS to_address, '0' AS token_id, CAST(w.amount AS DOUBLE) / 1e6 AS quantity,
       '0x' || repeat('0', 40) AS operator_address
FROM (SELECT hash, number, timestamp, unnest(withdrawals) AS w FROM chain_blocks)
