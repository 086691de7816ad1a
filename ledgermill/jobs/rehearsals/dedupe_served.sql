SELECT *, count(*) AS copies FROM served_transfers GROUP BY ALL
