WITH checked AS (
    SELECT 'chain_transactions' AS table_name, CAST(NULL AS VARCHAR) AS link, block_number,
           value IS NULL AS no_value, from_address,
           coalesce(to_address, from_address) AS to_address, copies
    FROM (SELECT *, count(*) AS copies FROM chain_transactions GROUP BY ALL)
    UNION ALL
    SELECT 'chain_token_transfers', transaction_hash, block_number, value IS NULL, from_address,
           to_address, copies
    FROM (SELECT *, count(*) AS copies FROM chain_token_transfers GROUP BY ALL)
    UNION ALL
    SELECT 'chain_traces', transaction_hash, block_number, value IS NULL, from_address,
           to_address, copies
    FROM (SELECT *, count(*) AS copies FROM chain_traces GROUP BY ALL)
)
SELECT table_name, rule_name, CAST(coalesce(sum(copies), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(CASE rule_name
           WHEN 'repeated' THEN copies - 1
           WHEN 'unknown_block'
               THEN if(block_number IN (SELECT number FROM chain_blocks), 0, copies)
           WHEN 'unknown_transaction'
               THEN if(link IS NULL OR link IN (SELECT hash FROM chain_transactions), 0, copies)
           WHEN 'null_value' THEN if(no_value, copies, 0)
           ELSE if(regexp_full_match(from_address, '0x[0-9a-f]{40}')
                   AND regexp_full_match(to_address, '0x[0-9a-f]{40}'), 0, copies)
       END), 0) AS BIGINT) AS bad_rows
FROM (
    SELECT table_name,
           unnest(['repeated', 'unknown_block', 'unknown_transaction', 'null_value',
                   'bad_address']) AS rule_name
    FROM unnest(['chain_transactions', 'chain_token_transfers', 'chain_traces']) t(table_name)
)
LEFT JOIN checked USING (table_name)
GROUP BY ALL
