SELECT id, dag_id, state, data_interval_end + INTERVAL 1 HOUR AS due_at,
       if(state = 'success', (epoch_us(end_date) - epoch_us(due_at)) / 1e6, NULL) AS late_seconds,
       'http://localhost:8080/dags/' || dag_id || '/grid?dag_run_id='
           || replace(url_encode(run_id), '%20', '+') AS run_url
FROM dag_run
WHERE run_type = 'scheduled'
  AND coalesce(late_seconds > 0, due_at < (SELECT max(updated_at) FROM dag_run))
