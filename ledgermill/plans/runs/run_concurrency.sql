WITH timed AS (
    FROM dag_run WHERE end_date > start_date
), starts AS (
    SELECT start_date,
           (SELECT count(*) FROM timed other
            WHERE other.start_date <= run.start_date AND run.start_date < other.end_date) AS load
    FROM timed run
)
SELECT CAST(start_date AS DATE) AS ds, count(*) AS started, max(load) AS peak_runs,
       first(start_date ORDER BY load DESC, start_date) AS peak_at
FROM starts
GROUP BY ds
