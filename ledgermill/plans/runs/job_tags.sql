SELECT dag_id, string_agg(name, ',' ORDER BY name) AS tags FROM dag_tag GROUP BY dag_id
