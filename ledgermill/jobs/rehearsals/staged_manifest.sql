SELECT file_path, CAST(coalesce(sum(strlen(line) + 1), 0) AS BIGINT) AS size_bytes
FROM staged_lines
WHERE regexp_full_match(file_path, 'transfers_from_2023-12-01/transfers_[^/]*')
GROUP BY file_path
