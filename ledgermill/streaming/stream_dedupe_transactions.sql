SELECT DISTINCT * FROM chain_transactions
