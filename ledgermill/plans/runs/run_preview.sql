SELECT row_number() OVER (ORDER BY end_date DESC, id DESC) AS place,
       id, dag_id, state, end_date, tags
FROM dag_run
LEFT JOIN (SELECT dag_id, string_agg(name, ',' ORDER BY name) AS tags FROM dag_tag GROUP BY dag_id)
    USING (dag_id)
WHERE end_date IS NOT NULL
QUALIFY place <= 5
