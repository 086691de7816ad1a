WITH ended AS (
    SELECT CAST(end_date AS DATE) AS ds, updated_at, updated_at > ds + INTERVAL 25 HOUR AS is_late
    FROM dag_run WHERE end_date IS NOT NULL
)
SELECT ds, count(*) AS run_count, count(*) FILTER (is_late) AS late_runs,
       max(updated_at) FILTER (is_late) AS last_update
FROM ended
GROUP BY ds
HAVING late_runs > 0
