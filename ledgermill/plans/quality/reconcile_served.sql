SELECT coalesce(t.hash, s.txn_hash) AS txn_hash,
       CASE WHEN count(t.hash) = 0 THEN 'unknown'
            WHEN count(s.txn_hash) = 0 THEN
                if(bool_or(t.block_number IN (SELECT block_number FROM chain_contracts)),
                   'missing', NULL)
            WHEN bool_or(s.quantity IS DISTINCT FROM t.value) THEN 'amount'
       END AS finding,
       count(s.txn_hash) AS served_rows, any_value(t.value) AS source_value
FROM (SELECT DISTINCT * FROM chain_transactions) t
FULL JOIN (FROM served_transfers WHERE txn_hash IS NOT NULL) s ON s.txn_hash = t.hash
GROUP BY 1
HAVING finding IS NOT NULL
