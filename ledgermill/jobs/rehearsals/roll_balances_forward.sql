WITH flows AS (
    SELECT DISTINCT * FROM chain_traces
    WHERE status = 1 AND value > 0 AND (call_type = 'call' OR call_type IS NULL)
), changes AS (
    SELECT to_address AS address, value AS change FROM flows
    UNION ALL
    SELECT from_address, -value FROM flows
    UNION ALL
    SELECT w.address, CAST(w.amount || '000000000' AS DECIMAL(38, 0))
    FROM (SELECT unnest(withdrawals) AS w FROM (SELECT DISTINCT * FROM chain_blocks))
    WHERE regexp_full_match(w.amount, '[0-9]{1,19}')
), nets AS (
    SELECT address, sum(change) AS net FROM changes WHERE address IS NOT NULL GROUP BY address
)
SELECT address, if(net IS NULL, eth_balance, coalesce(eth_balance, 0) + net) AS eth_balance,
       CASE WHEN net IS NULL THEN 'unchanged' WHEN b.address IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM chain_balances b FULL JOIN nets USING (address)
