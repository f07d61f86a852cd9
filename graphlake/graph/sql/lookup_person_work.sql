WITH work(role, id, person, date) AS (
    SELECT 'revision_author', id, author, date FROM revisions
    UNION ALL SELECT 'revision_committer', id, committer, committer_date FROM revisions
    UNION ALL SELECT 'release_author', id, author, date FROM releases
)
SELECT DISTINCT line AS fullname, role, id, date
FROM work JOIN list_lines ON list_name = 'persons' AND person = unhex(sha256(encode(line)[:32000]))
