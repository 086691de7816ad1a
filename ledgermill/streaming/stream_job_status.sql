SELECT dag_id, id AS last_run, state AS last_state, end_date AS last_end,
       count(*) OVER job AS run_count, count(*) FILTER (state = 'failed') OVER job AS failed_runs,
       tags
FROM dag_run
LEFT JOIN (SELECT dag_id, string_agg(name, ',' ORDER BY name) AS tags FROM dag_tag GROUP BY dag_id)
    USING (dag_id)
WHERE end_date IS NOT NULL AND state IN ('success', 'failed')
WINDOW job AS (PARTITION BY dag_id)
QUALIFY row_number() OVER (PARTITION BY dag_id ORDER BY end_date DESC, id DESC) = 1
