SELECT address, eth_balance FROM chain_balances
