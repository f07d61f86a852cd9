-- uses: owned_rows
SELECT * FROM owned_rows WHERE dst IS NOT NULL
