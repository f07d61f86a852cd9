WITH words AS (
    SELECT DISTINCT id, author, lower(decode(unhex(
        regexp_extract(hex(message), '^(?:..)*?((?:[46][1-9A-F]|[57][0-9A])+)', 1)
    ))) AS word
    FROM revisions
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS position, word,
    count(*) AS revision_count, count(DISTINCT author) AS author_count
FROM words
WHERE word <> ''
GROUP BY word
QUALIFY position <= 20
