WITH paid AS (
    SELECT DISTINCT * FROM chain_transactions WHERE value > 0 AND to_address IS NOT NULL
)
SELECT p.hash AS txn_hash, p.from_address, p.block_timestamp AS txn_ts, p.value,
       count(*) AS history_count, avg(earlier.value) AS history_mean
FROM paid p
JOIN paid earlier ON earlier.from_address = p.from_address
WHERE earlier.block_timestamp < p.block_timestamp
  AND earlier.block_timestamp >= p.block_timestamp - INTERVAL 24 HOUR
GROUP BY p.hash, p.from_address, p.block_timestamp, p.value
HAVING count(*) >= 3 AND p.value * count(*) > 5 * sum(earlier.value)
