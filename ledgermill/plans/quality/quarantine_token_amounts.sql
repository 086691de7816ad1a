SELECT DISTINCT transaction_hash, log_index, token_address, value,
       CASE WHEN value IS NULL OR regexp_full_match(value, ' *') THEN 'missing'
            WHEN NOT regexp_full_match(value,
                                       ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN 'malformed'
            WHEN coalesce(abs(TRY_CAST(value AS DOUBLE)) > 5.7896044618658097e38, true)
                THEN 'out_of_range'
       END AS reason
FROM chain_token_transfers
WHERE token_address NOT IN (SELECT address FROM chain_contracts WHERE is_erc721)
  AND reason IS NOT NULL
