SELECT name AS tag, CAST(end_date AS DATE) AS ds, count(*) AS run_count,
       count(*) FILTER (state = 'failed') AS failed_runs,
       median((epoch_us(end_date) - epoch_us(start_date)) / 1e6)
           FILTER (end_date >= start_date) AS median_seconds,
       avg((epoch_us(start_date) - epoch_us(queued_at)) / 1e6)
           FILTER (start_date >= queued_at) AS mean_wait_seconds
FROM dag_run JOIN dag_tag USING (dag_id)
WHERE end_date IS NOT NULL AND state IN ('success', 'failed')
GROUP BY ALL
