WITH marked AS (
    SELECT *, block_timestamp > lag(block_timestamp) OVER sender + INTERVAL 30 MINUTE AS is_new
    FROM (SELECT DISTINCT * FROM chain_transactions)
    WINDOW sender AS (PARTITION BY from_address ORDER BY block_timestamp)
), numbered AS (
    SELECT *,
           count(*) FILTER (is_new)
               OVER (PARTITION BY from_address ORDER BY block_timestamp) AS session
    FROM marked
)
SELECT from_address, min(block_timestamp) AS first_ts, max(block_timestamp) AS last_ts,
       count(*) AS txn_count, coalesce(sum(value), 0) AS total_value
FROM numbered
GROUP BY from_address, session
