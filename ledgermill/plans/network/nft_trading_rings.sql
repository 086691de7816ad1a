WITH RECURSIVE edges AS (
    SELECT DISTINCT token_address, from_address, to_address FROM chain_token_transfers
    WHERE token_address IN (SELECT address FROM chain_contracts WHERE is_erc721)
      AND from_address <> '0x' || repeat('0', 40) AND to_address <> '0x' || repeat('0', 40)
), paths AS (
    FROM edges
    UNION
    SELECT paths.token_address, paths.from_address, edges.to_address
    FROM paths
    JOIN edges ON edges.token_address = paths.token_address
              AND edges.from_address = paths.to_address
)
SELECT there.token_address, there.from_address AS address, min(there.to_address) AS ring_id,
       count(*) AS ring_size
FROM paths there
JOIN paths back ON back.token_address = there.token_address
               AND back.from_address = there.to_address AND back.to_address = there.from_address
GROUP BY ALL
HAVING ring_size > 1
