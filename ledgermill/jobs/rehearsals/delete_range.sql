SELECT * FROM served_transfers
WHERE txn_ts IS NULL OR txn_ts NOT BETWEEN '2023-12-17 00:00:00+00' AND '2023-12-18 00:00:00+00'
