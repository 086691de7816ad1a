WITH events AS (
    SELECT block_timestamp, from_address, to_address, NULL AS token_address, hash,
           value > 0 AND from_address <> to_address AS funds
    FROM (SELECT DISTINCT * FROM chain_transactions)
    UNION ALL
    SELECT block_timestamp, from_address, to_address, token_address, NULL, false
    FROM (SELECT DISTINCT * FROM chain_token_transfers)
), sides AS (
    SELECT from_address AS address, false AS is_receipt, * FROM events
    UNION ALL
    SELECT to_address, true, * FROM events
), activity AS (
    SELECT address, min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen,
           count(DISTINCT CAST(block_timestamp AS DATE)) AS active_days,
           count(DISTINCT token_address) AS token_count,
           count(*) FILTER (NOT is_receipt) AS sent, count(*) FILTER (is_receipt) AS received,
           first(from_address ORDER BY block_timestamp, hash)
               FILTER (is_receipt AND funds) AS funded_by
    FROM sides
    WHERE address IS NOT NULL
    GROUP BY address
)
SELECT activity.*, address IN (SELECT address FROM chain_contracts) AS is_contract, eth_balance
FROM activity LEFT JOIN chain_balances USING (address)
