-- uses: person_mentions
WITH known AS (SELECT DISTINCT pseudonym, lower(hex(fullname)) AS name FROM person_mentions)
SELECT DISTINCT id, authors.name AS author_name, committers.name AS committer_name
FROM revisions
LEFT JOIN known AS authors ON authors.pseudonym = author
LEFT JOIN known AS committers ON committers.pseudonym = committer
