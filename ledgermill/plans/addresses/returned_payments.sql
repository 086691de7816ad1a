WITH paid AS (
    SELECT DISTINCT * FROM chain_transactions WHERE value > 0 AND to_address IS NOT NULL
)
SELECT sent.hash AS txn_hash, back.hash AS return_hash, sent.value AS sent_value,
       back.value AS returned_value,
       (epoch_us(back.block_timestamp) - epoch_us(sent.block_timestamp)) // 1000000 AS delay_seconds
FROM paid sent
JOIN paid back ON back.from_address = sent.to_address AND back.to_address = sent.from_address
WHERE sent.from_address <> sent.to_address
  AND back.block_timestamp > sent.block_timestamp
  AND back.block_timestamp <= sent.block_timestamp + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY sent.hash ORDER BY back.block_timestamp, back.hash) = 1
