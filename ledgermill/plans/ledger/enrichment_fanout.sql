WITH sized AS (
    SELECT CAST(block_timestamp AS DATE) AS ds,
           (SELECT count(*) FROM chain_contracts WHERE block_number = t.block_number) AS c,
           (SELECT count(*) FROM chain_tokens WHERE block_number = t.block_number) AS k
    FROM chain_transactions t
)
SELECT ds, count(*) AS txn_rows, count(*) FILTER (c = 0) AS lost_rows,
       CAST(sum(c * greatest(k, 1)) AS BIGINT) AS left_rows,
       CAST(sum(c * k) AS BIGINT) AS inner_rows, max(c * greatest(k, 1)) AS max_fanout
FROM sized
GROUP BY ds
