SELECT DISTINCT hash AS txn_hash, block_timestamp AS txn_ts, from_address,
       to_address AS contract_address, value AS quantity,
       EXISTS (FROM chain_contracts WHERE address = t.to_address AND is_erc721) AS is_nft,
       (SELECT symbol FROM chain_tokens k WHERE address = t.to_address
        ORDER BY k.block_number DESC, symbol NULLS LAST LIMIT 1) AS symbol
FROM chain_transactions t
WHERE to_address IN (SELECT address FROM chain_contracts)
