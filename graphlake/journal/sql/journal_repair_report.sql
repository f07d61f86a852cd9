-- uses: kept_messages
WITH parts AS (
    SELECT *, CASE topic WHEN 'release' THEN 1 WHEN 'revision' THEN 2 ELSE 0 END AS roles,
        [m FOR m IN [body -> 'date', body -> 'committer_date'][:roles] IF json_type(m) = 'OBJECT']
            AS moments,
        [body ->> '$.author.fullname', body ->> '$.committer.fullname'][:roles] AS fullnames
    FROM kept_messages
), needs AS (
    SELECT topic, partition_id, log_offset,
        len([m FOR m IN moments IF
            (m ->> '$.timestamp.seconds')::BIGINT NOT BETWEEN -62135596800 AND 253402300799])
            AS time_reset,
        len([m FOR m IN moments IF (m ->> 'offset_bytes') IS NULL]) AS legacy_offset,
        len([f FOR f IN fullnames IF octet_length(from_base64(f)) > 32000]) AS name_cut,
        len(entries) - len(list_distinct([from_base64(e ->> 'name') FOR e IN entries]))
            AS entry_renamed,
        len(branches) - len(real_branches) AS null_branch,
        (topic = 'origin_visit_status' AND (body ->> 'type') IS NULL)::BIGINT AS no_type
    FROM parts
)
SELECT * FROM (
    UNPIVOT needs ON COLUMNS(* EXCLUDE (topic, partition_id, log_offset)) INTO NAME repair VALUE n
)
WHERE n > 0
