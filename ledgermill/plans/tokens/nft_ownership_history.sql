SELECT token_address, value AS token_id, row_number() OVER item AS step_no, to_address AS owner,
       block_timestamp AS held_from, lead(block_timestamp) OVER item AS held_until,
       coalesce(from_address = lag(to_address, 1, '0x' || repeat('0', 40)) OVER item,
                false) AS linked
FROM (SELECT DISTINCT * FROM chain_token_transfers)
WHERE value IS NOT NULL AND token_address IN (SELECT address FROM chain_contracts WHERE is_erc721)
WINDOW item AS (
    PARTITION BY token_address, value
    ORDER BY block_timestamp, block_number, log_index, transaction_hash
)
