-- uses: kept_messages, kept_entries, message_targets, target_kinds
WITH RECURSIVE branches AS MATERIALIZED (
    SELECT partition_id, log_offset, owner, place, from_base64(branch ->> 'name') AS name,
        branch ->> 'target' AS target, branch ->> 'target_type' AS target_type
    FROM (
        SELECT partition_id, log_offset, owner,
            unnest(branches) AS branch, generate_subscripts(branches, 1) AS place
        FROM kept_messages
    )
), firsts AS MATERIALIZED (
    SELECT DISTINCT ON (partition_id, log_offset, name) * FROM branches ORDER BY place
), walks AS (
    SELECT *, name AS end_name FROM branches
    UNION
    SELECT partition_id, log_offset, walks.owner, walks.place, walks.name,
        firsts.target, firsts.target_type, firsts.name
    FROM walks JOIN firsts USING (partition_id, log_offset)
    WHERE walks.target_type = 'alias' AND walks.target = lower(hex(firsts.name))
)
SELECT topic AS folder, 'nodes' AS file_kind, owner AS line
FROM kept_messages
WHERE topic IN ('origin', 'snapshot', 'release', 'revision', 'directory', 'content')
UNION ALL
SELECT split(topic, '_')[1], 'edges', owner || ' ' || node_id
FROM message_targets SEMI JOIN kept_messages USING (topic, partition_id, log_offset)
WHERE topic IN ('origin_visit_status', 'release', 'revision')
UNION ALL
SELECT 'snapshot', 'edges', format('{} arc:1:{}:{} {}', owner, kind, target, base64(name))
FROM walks JOIN target_kinds ON used_by = 'branch' AND type_name = target_type
WHERE target IS NOT NULL AND end_name <> ''::BLOB
    AND (end_name::VARCHAR NOT LIKE 'refs/%' OR end_name::VARCHAR SIMILAR TO 'refs/(heads|tags).*')
UNION ALL
SELECT 'directory', 'edges',
    format('arc:1:dir:{} arc:1:{}:{} {} {}', directory_id, kind, target, base64(name), perms)
FROM kept_entries JOIN target_kinds ON used_by = 'entry' AND type_name = type
