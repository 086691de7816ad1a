WITH refreshed AS (
    SELECT txn_hash, txn_ts, quantity FROM served_transfers
    WHERE txn_ts IS NULL OR CAST(txn_ts AS DATE) NOT BETWEEN '2023-12-17' AND '2023-12-18'
    UNION ALL
    SELECT hash, block_timestamp, value
    FROM chain_transactions
    JOIN chain_contracts USING (block_number)
    JOIN chain_tokens USING (block_number)
    WHERE CAST(block_timestamp AS DATE) BETWEEN '2023-12-17' AND '2023-12-18'
)
SELECT coalesce(strftime(txn_ts, '%Y%m%d'), 'none') AS day_key, count(*) AS row_count,
       count(DISTINCT txn_hash) AS txn_count, coalesce(sum(quantity), 0) AS total_quantity
FROM refreshed
GROUP BY day_key
