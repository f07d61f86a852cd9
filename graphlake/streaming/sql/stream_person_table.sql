-- uses: person_mentions
SELECT lower(hex(pseudonym)) AS sha256_fullname, lower(hex(fullname)) AS fullname,
    min(logged_at) AS first_logged_at
FROM person_mentions
GROUP BY ALL
