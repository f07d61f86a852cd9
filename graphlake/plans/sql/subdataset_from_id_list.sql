-- uses: owned_rows, listed_hashes
SELECT table_name, hash, count(*) AS row_count
FROM owned_rows JOIN listed_hashes ON hash = src[11:]
WHERE message_fits
GROUP BY ALL
