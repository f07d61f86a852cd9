SELECT DISTINCT sha1_git, octet_length(data) AS blob_length, CASE
    WHEN data IS NULL THEN 'missing'
    WHEN blob_length <> length THEN 'wrong_length'
    WHEN sha1(data) = sha1 AND sha256(data) = sha256
        AND sha1(encode('blob ' || length) || '\x00'::BLOB || data) = sha1_git THEN 'ok'
    ELSE 'wrong_checksum' END AS verdict
FROM file_contents LEFT JOIN blob_store USING (sha1)
