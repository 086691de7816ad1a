WITH daily AS (
    SELECT w.address, CAST(timestamp AS DATE) AS ds, count(*) AS payouts,
           sum(CAST(w.amount AS DECIMAL(38, 0))) AS amount
    FROM (SELECT timestamp, unnest(withdrawals) AS w FROM (SELECT DISTINCT * FROM chain_blocks))
    WHERE w.address IS NOT NULL AND regexp_full_match(w.amount, '[0-9]{1,19}')
    GROUP BY ALL
)
SELECT *,
       sum(amount) OVER (
           PARTITION BY address ORDER BY ds RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW
       ) AS week_amount
FROM daily
