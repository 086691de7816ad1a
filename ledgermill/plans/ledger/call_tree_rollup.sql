WITH calls AS (
    SELECT DISTINCT *, coalesce(trace_address, '') AS call_path
    FROM chain_traces WHERE transaction_hash IS NOT NULL
)
SELECT above.transaction_hash, above.call_path,
       if(above.call_path = '', 0, len(string_split(above.call_path, ','))) AS depth,
       count(*) AS calls_below, count(*) FILTER (status = 0) AS failed_below,
       coalesce(sum(value) FILTER (status = 1 AND call_type = 'call'), 0) AS value_below
FROM (SELECT DISTINCT transaction_hash, call_path FROM calls) above
JOIN calls below ON below.transaction_hash = above.transaction_hash
WHERE if(above.call_path = '', below.call_path <> '',
         starts_with(below.call_path, above.call_path || ','))
GROUP BY above.transaction_hash, above.call_path
