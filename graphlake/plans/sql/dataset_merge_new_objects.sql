-- uses: kept_messages, kept_entries, export_visit_statuses, export_snapshots
-- uses: export_revision_history, dataset_table_names
WITH in_dataset(table_name, identity) AS (
    SELECT 'visit_statuses', concat_ws(' ', visit, epoch_us(date), origin) FROM visit_statuses
    UNION SELECT 'snapshot_branches', snapshot_id || ' ' || lower(hex(name)) FROM snapshot_branches
    UNION SELECT 'releases', id FROM releases
    UNION SELECT 'revisions', id FROM revisions
    UNION SELECT 'revision_history', id || ' ' || parent_rank FROM revision_history
    UNION SELECT 'directory_entries', directory_id || ' ' || hex(name) FROM directory_entries
    UNION SELECT 'file_contents', sha1_git FROM file_contents
), in_journal(table_name, identity) AS (
    SELECT 'visit_statuses', concat_ws(' ', visit, epoch_us(date), origin)
        FROM export_visit_statuses
    UNION SELECT 'snapshot_branches', snapshot_id || ' ' || name FROM export_snapshots
    UNION SELECT topic || 's', owner[11:] FROM kept_messages WHERE topic IN ('release', 'revision')
    UNION SELECT 'revision_history', id || ' ' || parent_rank FROM export_revision_history
    UNION SELECT 'directory_entries', directory_id || ' ' || hex(name) FROM kept_entries
    UNION SELECT 'file_contents', owner[11:] FROM kept_messages WHERE topic = 'content'
)
SELECT table_name, count(in_dataset.identity) AS rows_before,
    count(in_dataset.identity || in_journal.identity) AS rows_matched,
    count(in_journal.identity) - rows_matched AS rows_added,
    rows_before + rows_added AS rows_after
FROM in_dataset FULL JOIN in_journal USING (table_name, identity)
RIGHT JOIN dataset_table_names USING (table_name)
GROUP BY table_name
