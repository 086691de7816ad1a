SELECT * FROM chain_balances
