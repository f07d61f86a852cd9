-- uses: person_mentions
SELECT DISTINCT lower(hex(pseudonym)) AS sha256_fullname, lower(hex(fullname)) AS fullname
FROM person_mentions
