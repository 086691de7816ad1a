SELECT id, dag_id, run_id, state, start_date, end_date, tags,
       strftime(end_date, '%Y%m%d') AS day_key
FROM dag_run
LEFT JOIN (SELECT dag_id, string_agg(name, ',' ORDER BY name) AS tags FROM dag_tag GROUP BY dag_id)
    USING (dag_id)
WHERE end_date >= '2023-11-01 00:00:00+00' AND end_date < '2023-12-01 00:00:00+00'
