SELECT t.hash AS txn_hash, t.block_hash, t.transaction_type AS transfer_type,
       t.transaction_index AS ref_index, t.block_number, t.from_address, t.to_address,
       c.address AS contract_address, t.value AS quantity, t.block_timestamp AS txn_ts,
       k.symbol AS token_id, t.block_hash AS operator_address,
       hour(t.block_timestamp) AS update_time
FROM chain_transactions t
JOIN chain_contracts c ON c.block_number = t.block_number
LEFT JOIN chain_tokens k ON k.block_number = t.block_number
WHERE CAST(t.block_timestamp AS DATE) >= '2018-01-01'
