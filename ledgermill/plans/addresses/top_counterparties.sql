WITH contacts AS (
    SELECT from_address, to_address, transaction_hash FROM chain_token_transfers
    UNION
    SELECT from_address, to_address, hash FROM chain_transactions WHERE value > 0
    UNION
    SELECT from_address, to_address, transaction_hash FROM chain_traces
    WHERE value > 0 AND call_type <> 'delegatecall'
)
SELECT from_address,
       row_number() OVER (PARTITION BY from_address ORDER BY count(*) DESC, to_address) AS place,
       to_address, count(*) AS txn_count
FROM contacts
WHERE from_address <> to_address AND transaction_hash IS NOT NULL
GROUP BY from_address, to_address
QUALIFY place <= 3
