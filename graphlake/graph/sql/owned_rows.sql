-- uses: branch_ends, target_kinds
WITH typed(table_name, owner, used_by, type_name, target, name, perms, message_fits) AS (
    SELECT 'visit_statuses', 'ori:' || sha1(origin), 'branch', 'snapshot', snapshot,
        NULL::BLOB, NULL::INT, true
    FROM visit_statuses
    UNION ALL
    SELECT 'snapshot_branches', 'snp:' || snapshot_id, 'branch', end_type,
        IF(end_name = ''::BLOB, NULL, end_target), name, NULL, true
    FROM snapshot_branches LEFT JOIN branch_ends USING (snapshot_id, name)
    UNION ALL
    SELECT 'releases', 'rel:' || id, 'branch', target_type, target, NULL, NULL,
        octet_length(message) < 100000
    FROM releases
    UNION ALL
    SELECT 'revisions', 'rev:' || id, 'entry', 'dir', directory, NULL, NULL,
        octet_length(message) < 100000
    FROM revisions
    UNION ALL
    SELECT 'revision_history', 'rev:' || id, 'entry', 'rev', parent_id, NULL, NULL, true
    FROM revision_history
    UNION ALL
    SELECT 'directory_entries', 'dir:' || directory_id, 'entry', type, target, name, perms, true
    FROM directory_entries
    UNION ALL
    SELECT 'file_contents', 'cnt:' || sha1_git, NULL, NULL, NULL, NULL, NULL, true
    FROM file_contents
)
SELECT table_name, 'arc:1:' || owner AS src, 'arc:1:' || kind || ':' || target AS dst,
    name, perms, message_fits
FROM typed LEFT JOIN target_kinds USING (used_by, type_name)
