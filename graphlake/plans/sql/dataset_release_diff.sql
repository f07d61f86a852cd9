-- uses: export_visit_statuses, export_snapshots, export_releases, export_revisions
-- uses: export_revision_history, export_directories, export_contents_with_data
WITH statuses AS (
    SELECT false AS is_new, * FROM visit_statuses
    UNION ALL SELECT true, * FROM export_visit_statuses
), branches AS (
    SELECT false AS is_new, * REPLACE (lower(hex(name)) AS name) FROM snapshot_branches
    UNION ALL SELECT true, * FROM export_snapshots WHERE name IS NOT NULL
), tags AS (
    SELECT true AS is_new, * FROM export_releases
    UNION ALL BY NAME
    SELECT false AS is_new, id, target, target_type, date, date_offset,
        lower(hex(COLUMNS('name|message|author|raw')))
    FROM releases
), commits AS (
    SELECT true AS is_new, * FROM export_revisions
    UNION ALL BY NAME
    SELECT false AS is_new, id, date, date_offset, committer_date, committer_offset, directory,
        type, lower(hex(COLUMNS('message|author|^committer$|raw')))
    FROM revisions
), parents AS (
    SELECT false AS is_new, * FROM revision_history
    UNION ALL SELECT true, * FROM export_revision_history
), entries AS (
    SELECT false AS is_new, * REPLACE (lower(hex(name)) AS name) FROM directory_entries
    UNION ALL SELECT true, * EXCLUDE (raw_manifest) FROM export_directories WHERE name IS NOT NULL
), contents AS (
    SELECT false AS is_new, * FROM file_contents
    UNION ALL SELECT true, * EXCLUDE (data) FROM export_contents_with_data
), records(table_name, owner, identity, is_new, record) AS (
    SELECT 'visit_statuses', 'ori:' || sha1(origin), visit || ' ' || epoch_us(date), is_new,
        to_json(statuses)
    FROM statuses
    UNION ALL SELECT 'snapshot_branches', 'snp:' || snapshot_id, name, is_new, to_json(branches)
    FROM branches
    UNION ALL SELECT 'releases', 'rel:' || id, '', is_new, to_json(tags) FROM tags
    UNION ALL SELECT 'revisions', 'rev:' || id, '', is_new, to_json(commits) FROM commits
    UNION ALL SELECT 'revision_history', 'rev:' || id, parent_rank::TEXT, is_new, to_json(parents)
    FROM parents
    UNION ALL SELECT 'directory_entries', 'dir:' || directory_id, name, is_new, to_json(entries)
    FROM entries
    UNION ALL SELECT 'file_contents', 'cnt:' || sha1_git, '', is_new, to_json(contents)
    FROM contents
), sided AS MATERIALIZED (
    SELECT table_name, owner, identity, json_merge_patch(record, '{"is_new": null}') AS fields,
        bool_or(NOT is_new) AS in_old, bool_or(is_new) AS in_new
    FROM records
    GROUP BY ALL
), changes AS (
    SELECT table_name, owner, string_agg(DISTINCT field, ',' ORDER BY field) AS changed
    FROM (
        SELECT table_name, owner, earlier.fields AS was, later.fields AS now,
            unnest(json_keys(earlier.fields) || json_keys(later.fields)) AS field
        FROM sided AS earlier JOIN sided AS later USING (table_name, owner, identity)
        WHERE earlier.in_old AND later.in_new
    )
    WHERE (was ->> field) IS DISTINCT FROM (now ->> field)
    GROUP BY ALL
)
SELECT table_name, 'arc:1:' || owner AS node_id,
    count(*) FILTER (in_old AND in_new) AS common_rows,
    count(*) FILTER (NOT in_new) AS old_only_rows, count(*) FILTER (NOT in_old) AS new_only_rows,
    coalesce(changed, '') AS changed_columns
FROM sided LEFT JOIN changes USING (table_name, owner)
GROUP BY ALL
