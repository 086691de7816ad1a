WITH fungible AS (
    SELECT DISTINCT * FROM chain_token_transfers
    WHERE regexp_full_match(value, '[0-9]{1,78}')
      AND token_address NOT IN (SELECT address FROM chain_contracts WHERE is_erc721)
), daily AS (
    SELECT token_address, CAST(block_timestamp AS DATE) AS ds,
           sum(CAST(if(from_address = '0x' || repeat('0', 40), value, '0') AS BIGNUM)) AS minted,
           sum(CAST(if(to_address = '0x' || repeat('0', 40), value, '0') AS BIGNUM)) AS burned
    FROM fungible
    WHERE '0x' || repeat('0', 40) IN (from_address, to_address)
    GROUP BY ALL
)
SELECT day.token_address, day.ds, CAST(day.minted AS VARCHAR) AS minted,
       CAST(day.burned AS VARCHAR) AS burned,
       CAST(sum(so_far.minted) - sum(so_far.burned) AS VARCHAR) AS net_supply
FROM daily day
JOIN daily so_far ON so_far.token_address = day.token_address AND so_far.ds <= day.ds
GROUP BY ALL
