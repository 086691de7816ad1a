WITH audiences AS (
    SELECT token_address, to_address, count(*) OVER (PARTITION BY token_address) AS size
    FROM (SELECT DISTINCT token_address, to_address FROM chain_token_transfers)
    WHERE to_address <> '0x' || repeat('0', 40)
    QUALIFY size >= 10
)
SELECT a.token_address AS token_a, b.token_address AS token_b,
       count(*) / (a.size + b.size - count(*)) AS similarity,
       a.size AS audience_a, b.size AS audience_b
FROM audiences a
JOIN audiences b ON a.to_address = b.to_address AND a.token_address < b.token_address
GROUP BY a.token_address, b.token_address, a.size, b.size
HAVING similarity >= 0.3
