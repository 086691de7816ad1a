SELECT DISTINCT l.transaction_hash, l.log_index, l.token_address, t.from_address AS initiator,
       coalesce(l.from_address = t.from_address, false) AS by_owner
FROM chain_token_transfers l
JOIN chain_transactions t ON t.hash = l.transaction_hash AND t.block_timestamp = l.block_timestamp
