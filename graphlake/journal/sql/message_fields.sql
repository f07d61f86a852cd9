-- Every listed field of every topic: where it lies, its form, and whether it is required.
WITH people(topic, path) AS (
    VALUES ('release', '$.author'), ('revision', '$.author'), ('revision', '$.committer')
), moments(topic, path) AS (
    VALUES ('release', '$.date'), ('revision', '$.date'), ('revision', '$.committer_date')
), holders(topic, parent, members) AS (
    VALUES
        ('origin', '$', ['url text *']),
        ('origin_visit', '$', ['origin text *', 'visit int64 *', 'date time *', 'type text *']),
        ('origin_visit_status', '$', ['origin text *', 'visit int64 *', 'date time *',
            'status text *', 'snapshot hex', 'type text']),
        ('snapshot', '$', ['id hex *', 'branches list *']),
        ('snapshot', '$.branches', ['[] object *']),
        ('snapshot', '$.branches[]', ['name bytes *', 'target hex', 'target_type text']),
        ('release', '$', ['id hex *', 'name bytes *', 'message bytes', 'target hex',
            'target_type text *', 'author object', 'date object', 'raw_manifest bytes']),
        ('revision', '$', ['id hex *', 'message bytes', 'author object', 'committer object',
            'date object', 'committer_date object', 'directory hex *', 'type text *',
            'parents list *', 'extra_headers list', 'raw_manifest bytes']),
        ('revision', '$.parents', ['[] hex *']),
        ('revision', '$.extra_headers', ['[] object *']),
        ('revision', '$.extra_headers[]', ['key bytes *', 'value bytes *']),
        ('directory', '$', ['id hex *', 'entries list *', 'raw_manifest bytes']),
        ('directory', '$.entries', ['[] object *']),
        ('directory', '$.entries[]',
            ['name bytes *', 'type text *', 'target hex *', 'perms int32 *']),
        ('content', '$', ['sha1 hex *', 'sha1_git hex *', 'sha256 hex *', 'blake2s256 hex *',
            'length int64 *', 'status text *']),
        ('skipped_content', '$', ['sha1 hex', 'sha1_git hex', 'sha256 hex', 'blake2s256 hex',
            'length int64', 'status text *', 'reason text'])
    UNION ALL SELECT topic, path, ['fullname bytes *'] FROM people
    UNION ALL SELECT topic, path,
        ['timestamp object *', 'offset_bytes bytes', 'offset int32', 'negative_utc boolean']
        FROM moments
    UNION ALL SELECT topic, path || '.timestamp', ['seconds int64 *', 'microseconds micros *']
        FROM moments
)
SELECT topic, parent, words[1] AS field, words[2] AS form, len(words) = 3 AS required,
    parent || IF(field = '[]', '', '.') || field AS path
FROM (SELECT topic, parent, split(unnest(members), ' ') AS words FROM holders)
