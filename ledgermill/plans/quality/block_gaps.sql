WITH gaps AS (
    SELECT number + 1 AS first_missing, lead(number) OVER (ORDER BY number) - 1 AS last_missing
    FROM chain_blocks
    QUALIFY last_missing >= first_missing
)
SELECT first_missing, last_missing, last_missing - first_missing + 1 AS missing_blocks,
       count(DISTINCT hash) AS txn_count
FROM gaps
LEFT JOIN chain_transactions ON block_number BETWEEN first_missing AND last_missing
GROUP BY first_missing, last_missing
