SELECT unnest([
    'visit_statuses', 'snapshot_branches', 'releases', 'revisions', 'revision_history',
    'directory_entries', 'file_contents'
]) AS table_name
