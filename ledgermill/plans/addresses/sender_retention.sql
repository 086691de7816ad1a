WITH active AS (
    SELECT DISTINCT from_address, CAST(block_timestamp AS DATE) AS ds FROM chain_transactions
), cohorts AS (
    SELECT from_address, min(ds) AS cohort_day, count(*) OVER (PARTITION BY min(ds)) AS cohort_size
    FROM active GROUP BY from_address
)
SELECT cohort_day, ds - cohort_day AS days_later, count(*) AS active_senders, cohort_size,
       count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (from_address)
GROUP BY cohort_day, ds, cohort_size
