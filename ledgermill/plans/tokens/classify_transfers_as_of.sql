WITH placed AS (
    SELECT DISTINCT transaction_hash, log_index, token_address,
           (SELECT max(c.block_number) FROM chain_contracts c
            WHERE c.address = t.token_address
              AND c.block_number <= t.block_number) AS deployed_block
    FROM chain_token_transfers t
)
SELECT *,
       CAST(if(EXISTS (FROM chain_contracts
                       WHERE address = token_address AND block_number = deployed_block
                         AND is_erc721),
               200, 10) AS BIGINT) AS transfer_type
FROM placed
