WITH planned AS (
    FROM dag_run WHERE run_type IN ('scheduled', 'backfill')
), gaps AS (
    SELECT dag_id,
           max(data_interval_end) OVER (
               PARTITION BY dag_id ORDER BY data_interval_start
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS gap_start,
           data_interval_start AS gap_end
    FROM planned
    WHERE state = 'success' AND data_interval_end > data_interval_start
    QUALIFY gap_end > gap_start
)
SELECT *,
       (SELECT count(*) FROM planned
        WHERE dag_id = gaps.dag_id AND state = 'failed'
          AND data_interval_start >= gap_start AND data_interval_start < gap_end) AS failed_runs
FROM gaps
