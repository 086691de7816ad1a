WITH RECURSIVE creators AS (
    SELECT to_address AS contract_address,
           first(from_address ORDER BY block_timestamp, block_number, from_address) AS creator
    FROM chain_traces
    WHERE trace_type = 'create' AND status = 1
      AND from_address IS NOT NULL AND to_address IS NOT NULL
    GROUP BY to_address
), lines AS (
    SELECT contract_address, creator AS root_deployer, CAST(1 AS BIGINT) AS depth
    FROM creators WHERE creator NOT IN (SELECT contract_address FROM creators)
    UNION ALL
    SELECT child.contract_address, root_deployer, depth + 1
    FROM lines JOIN creators child ON child.creator = lines.contract_address
)
SELECT * FROM creators LEFT JOIN lines USING (contract_address)
