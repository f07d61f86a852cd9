-- uses: screened_messages
SELECT logged_at, from_base64(body -> role ->> 'fullname')[:32000] AS fullname,
    unhex(sha256(fullname)) AS pseudonym
FROM screened_messages, (VALUES ('author'), ('committer')) AS roles(role)
WHERE fault IS NULL AND (topic = 'revision' OR (topic = 'release' AND role = 'author'))
    AND (body -> role ->> 'fullname') IS NOT NULL
