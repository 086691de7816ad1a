WITH split AS (
    SELECT file_path, line,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\n]*),){13}') AS well_formed,
           [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"')
                 ELSE nullif(field, '') END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\n]*),', 1)] AS f
    FROM staged_lines
), records AS (
    SELECT file_path, line, f[1] AS txn_hash, f[2] AS block_hash,
           TRY_CAST(f[3] AS BIGINT) AS transfer_type, TRY_CAST(f[4] AS BIGINT) AS ref_index,
           TRY_CAST(f[5] AS BIGINT) AS block_number, f[6] AS from_address, f[7] AS to_address,
           f[8] AS contract_address, TRY_CAST(f[9] AS DECIMAL(38, 0)) AS quantity,
           TRY_CAST(f[10] AS TIMESTAMPTZ) AS txn_ts, f[11] AS token_id, f[12] AS operator_address,
           TRY_CAST(f[13] AS BIGINT) AS update_time,
           well_formed
           AND list_count([f[3], f[4], f[5], f[9], f[10], f[13]])
               = list_count([transfer_type, ref_index, block_number, quantity, update_time])
                 + CAST(txn_ts IS NOT NULL AS INT)
           AND regexp_full_match(concat_ws(';', '', f[3], f[4], f[5], f[9], f[13]), '(;[+-]?\d+)*')
           AND f[10] IS NOT DISTINCT FROM strftime(txn_ts, '%Y-%m-%d %H:%M:%S UTC') AS is_good
    FROM split
)
SELECT * EXCLUDE (file_path, line, is_good)
FROM records
WHERE line IS NOT NULL
QUALIFY bool_and(is_good) OVER (PARTITION BY file_path)
