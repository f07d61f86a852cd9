-- uses: well_formed_messages, masked_nodes
SELECT *,
    'arc:1:' || CASE
        WHEN topic = 'origin' THEN 'ori:' || sha1(body ->> 'url')
        WHEN topic LIKE 'origin%' THEN 'ori:' || sha1(body ->> 'origin')
        WHEN topic LIKE '%content' THEN 'cnt:' || (body ->> 'sha1_git')
        ELSE replace(topic[:3], 'sna', 'snp') || ':' || (body ->> 'id')
    END AS owner,
    IF(topic = 'snapshot', json_extract(body, '$.branches[*]'), []) AS branches,
    IF(topic = 'revision', json_extract_string(body, '$.parents[*]'), []) AS parents,
    IF(topic = 'revision', json_extract(body, '$.extra_headers[*]'), []) AS headers,
    IF(topic = 'directory', json_extract(body, '$.entries[*]'), []) AS entries,
    [b FOR b IN branches IF (b ->> 'target') IS NOT NULL AND (b ->> 'target_type') IS NOT NULL]
        AS real_branches,
    [
        {table_name: topic, n: 1},
        {table_name: 'snapshot_branch', n: len(real_branches)},
        {table_name: 'revision_history', n: len(parents)},
        {table_name: 'revision_extra_headers', n: len(headers)},
        {table_name: 'directory_entry', n: len(entries)}
    ] AS table_rows,
    CASE
        WHEN true IN [hex(from_base64(e ->> 'name')) SIMILAR TO '(..)*2F.*' FOR e IN entries]
            THEN 'invalid_directory'
        WHEN owner IN (FROM masked_nodes) THEN 'masked'
    END AS fault
FROM (FROM well_formed_messages OFFSET 0)
