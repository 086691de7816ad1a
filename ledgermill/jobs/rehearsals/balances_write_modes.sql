SELECT CAST(write_no AS BIGINT) AS write_no, write_mode, written,
       copies * (SELECT count(*) FROM chain_balances) AS row_count,
       copies * (SELECT coalesce(sum(eth_balance), 0) FROM chain_balances) AS total_balance
FROM (VALUES (1, 'fail', true, 1), (2, 'append', true, 2), (3, 'fail', false, 2),
             (4, 'replace', true, 1)) writes(write_no, write_mode, written, copies)
