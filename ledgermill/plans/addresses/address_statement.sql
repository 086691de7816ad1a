WITH paid AS (
    SELECT DISTINCT * FROM chain_transactions WHERE value > 0 AND to_address IS NOT NULL
), lines AS (
    SELECT *, from_address AS address, 'out' AS direction, to_address AS counterparty,
           -value AS amount
    FROM paid
    UNION ALL
    SELECT *, to_address, 'in', from_address, value FROM paid
)
SELECT address, hash AS txn_hash, direction, block_timestamp AS txn_ts, counterparty, amount,
       sum(amount) OVER (
           PARTITION BY address
           ORDER BY block_timestamp, block_number, transaction_index, hash, direction DESC
       ) AS running_net
FROM lines
