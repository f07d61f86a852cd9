-- uses: readable_texts
SELECT (row_number() OVER (ORDER BY target_count DESC, bytes))::INT AS position,
    lower(hex(bytes)) AS name_hex, text AS name, target_count
FROM (
    SELECT name AS bytes, count(DISTINCT target) AS target_count FROM directory_entries GROUP BY 1
)
JOIN readable_texts USING (bytes)
QUALIFY position <= 10
