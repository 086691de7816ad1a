WITH ordered AS (
    SELECT *, count(*) FILTER (state = 'success') OVER job AS successes,
           lead(if(state = 'success', end_date, NULL)) OVER job AS next_success
    FROM dag_run
    WHERE end_date IS NOT NULL AND state IN ('success', 'failed')
    WINDOW job AS (PARTITION BY dag_id ORDER BY end_date, id)
)
SELECT dag_id, first(id ORDER BY end_date, id) AS first_run, count(*) AS failures,
       min(end_date) AS first_failed_at, max(end_date) AS last_failed_at,
       max(next_success) AS recovered_at
FROM ordered
WHERE state = 'failed'
GROUP BY dag_id, successes
