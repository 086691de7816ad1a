WITH fungible AS (
    SELECT DISTINCT * FROM chain_token_transfers
    WHERE regexp_full_match(value, '[0-9]{1,78}')
      AND token_address NOT IN (SELECT address FROM chain_contracts WHERE is_erc721)
), reported AS (
    SELECT address, CAST(decimals AS BIGINT) AS places
    FROM (FROM chain_tokens WHERE regexp_full_match(decimals, '[0-9]{1,2}'))
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY block_number DESC, places DESC) = 1
)
SELECT token_address, CAST(block_timestamp AS DATE) AS ds, coalesce(places, 6) AS decimals,
       places IS NULL AS assumed, count(*) AS transfers,
       sum(CAST(value AS DOUBLE) / pow(10, coalesce(places, 6))) AS volume
FROM fungible
LEFT JOIN reported ON address = token_address
GROUP BY ALL
