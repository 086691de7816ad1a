-- The column id is random, and is left out.
SELECT t.transaction_hash AS txn_hash, t.block_hash,
       CAST(if(c.is_erc721, 200, 10) AS BIGINT) AS transfer_type, t.log_index AS ref_index,
       t.block_number, CAST(floor(epoch(t.block_timestamp)) AS BIGINT) AS txn_ts,
       t.token_address AS contract_address, t.from_address, t.to_address,
       if(c.is_erc721, t.value, '0') AS token_id,
       if(c.is_erc721, 1,
          CASE WHEN regexp_full_match(t.value,
                                      ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND abs(TRY_CAST(t.value AS DOUBLE)) <= 5.7896044618658097e38
               THEN TRY_CAST(t.value AS DOUBLE) / 1e6 END) AS quantity,
       '0x' || repeat('0', 40) AS operator_address
FROM chain_token_transfers t
LEFT JOIN chain_contracts c ON c.address = t.token_address
