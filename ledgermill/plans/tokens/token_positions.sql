WITH fungible AS (
    SELECT DISTINCT * FROM chain_token_transfers
    WHERE regexp_full_match(value, '[0-9]{1,78}')
      AND token_address NOT IN (SELECT address FROM chain_contracts WHERE is_erc721)
), sides AS (
    SELECT token_address, to_address AS holder, CAST(value AS BIGNUM) AS amount, block_timestamp
    FROM fungible
    UNION ALL
    SELECT token_address, from_address, CAST('-' || value AS BIGNUM), block_timestamp
    FROM fungible
)
SELECT token_address, holder, CAST(sum(amount) AS VARCHAR) AS net_amount,
       max(block_timestamp) AS last_moved
FROM sides
WHERE holder <> '0x' || repeat('0', 40)
GROUP BY ALL
HAVING ltrim(net_amount, '-') <> '0'
