SELECT t.*, c.is_erc721
FROM chain_token_transfers t LEFT JOIN chain_contracts c ON c.address = t.token_address
