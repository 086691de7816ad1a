SELECT address, eth_balance, rank() OVER richest_first AS place,
       CAST(sum(eth_balance) OVER richest_first AS DOUBLE)
           / CAST(sum(eth_balance) OVER () AS DOUBLE) AS cumulative_share,
       address IN (SELECT address FROM chain_contracts) AS is_contract
FROM chain_balances
WHERE eth_balance > 0
WINDOW richest_first AS (ORDER BY eth_balance DESC)
