SELECT hash AS txn_hash, ds, value,
       count(*) OVER day / least(count(*) OVER day, 100) AS weight
FROM (SELECT DISTINCT *, CAST(block_timestamp AS DATE) AS ds FROM chain_transactions)
WINDOW day AS (PARTITION BY ds)
QUALIFY row_number() OVER (PARTITION BY ds ORDER BY sha256('audit:' || hash)) <= 100
