WITH RECURSIVE paid AS (
    SELECT DISTINCT * FROM chain_transactions WHERE value > 0 AND to_address IS NOT NULL
), origin AS (
    SELECT from_address FROM paid GROUP BY from_address ORDER BY count(*) DESC, from_address LIMIT 1
), trail_ends AS (
    SELECT hash, to_address, block_timestamp FROM paid WHERE from_address IN (FROM origin)
    UNION
    SELECT paid.hash, paid.to_address, paid.block_timestamp
    FROM trail_ends
    JOIN paid ON paid.from_address = trail_ends.to_address
             AND paid.block_timestamp > trail_ends.block_timestamp
)
SELECT to_address AS address, min(block_timestamp) AS reached_at,
       first(hash ORDER BY block_timestamp, hash) AS via_txn
FROM trail_ends
WHERE to_address NOT IN (FROM origin)
GROUP BY to_address
