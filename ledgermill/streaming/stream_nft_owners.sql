SELECT token_address, value AS token_id, to_address AS owner, block_timestamp AS owned_since,
       transaction_hash AS txn_hash
FROM chain_token_transfers
WHERE value IS NOT NULL AND token_address IN (SELECT address FROM chain_contracts WHERE is_erc721)
QUALIFY row_number() OVER (
    PARTITION BY token_address, value
    ORDER BY block_timestamp DESC, block_number DESC, log_index DESC, transaction_hash DESC
) = 1
