WITH judged AS (
    SELECT CAST(block_timestamp AS DATE) AS ds, value,
           CASE WHEN status = 0 THEN 'failed'
                WHEN trace_address IS NULL AND EXISTS (
                    FROM chain_transactions t
                    WHERE t.hash = c.transaction_hash AND t.from_address = c.from_address
                      AND t.to_address = c.to_address AND t.value = c.value
                ) THEN 'doubled'
                ELSE 'genuine' END AS verdict
    FROM chain_traces c
    WHERE value > 0 AND call_type <> 'delegatecall'
      AND from_address IS NOT NULL AND to_address IS NOT NULL
)
SELECT ds, verdict, count(*) AS row_count, sum(value) AS total_value FROM judged GROUP BY ALL
