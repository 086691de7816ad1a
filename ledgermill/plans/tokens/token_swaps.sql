WITH legs AS (
    SELECT DISTINCT t.hash, t.block_timestamp, t.from_address AS trader, l.log_index,
           l.token_address, l.value, l.from_address, l.to_address
    FROM chain_transactions t JOIN chain_token_transfers l ON l.transaction_hash = t.hash
), sold AS (
    SELECT DISTINCT ON (hash) * FROM legs WHERE from_address = trader ORDER BY hash, log_index
), bought AS (
    SELECT DISTINCT ON (hash) * FROM legs WHERE to_address = trader ORDER BY hash, log_index DESC
)
SELECT sold.hash AS txn_hash, sold.block_timestamp AS txn_ts, sold.trader,
       sold.token_address AS sold_token, sold.value AS sold_value,
       bought.token_address AS bought_token, bought.value AS bought_value,
       (SELECT count(*) FROM legs WHERE hash = sold.hash) AS legs
FROM sold
JOIN bought ON bought.hash = sold.hash AND bought.token_address <> sold.token_address
