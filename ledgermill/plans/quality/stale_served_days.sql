WITH expected AS (
    SELECT t.hash AS txn_hash, t.block_hash, t.transaction_type AS transfer_type,
           t.transaction_index AS ref_index, t.block_number, t.from_address, t.to_address,
           c.address AS contract_address, t.value AS quantity, t.block_timestamp AS txn_ts,
           k.symbol AS token_id, t.block_hash AS operator_address,
           hour(t.block_timestamp) AS update_time
    FROM chain_transactions t
    JOIN chain_contracts c ON c.block_number = t.block_number
    JOIN chain_tokens k ON k.block_number = t.block_number
), differences AS (
    (FROM served_transfers EXCEPT ALL FROM expected)
    UNION ALL
    (FROM expected EXCEPT ALL FROM served_transfers)
)
SELECT ds,
       (SELECT count(*) FROM served_transfers
        WHERE CAST(txn_ts AS DATE) IS NOT DISTINCT FROM ds) AS stored_rows,
       (SELECT count(*) FROM expected
        WHERE CAST(txn_ts AS DATE) IS NOT DISTINCT FROM ds) AS expected_rows
FROM (SELECT DISTINCT CAST(txn_ts AS DATE) AS ds FROM differences)
