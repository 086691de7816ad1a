SELECT address, block_number AS valid_from, lead(block_number) OVER history AS valid_to,
       row_number() OVER history AS version_no, bool_or(is_erc721) AS is_erc721
FROM chain_contracts
GROUP BY address, block_number
WINDOW history AS (PARTITION BY address ORDER BY block_number)
