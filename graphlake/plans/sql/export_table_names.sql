-- uses: message_fields
SELECT topic AS table_name FROM message_fields
UNION
SELECT unnest(['snapshot_branch', 'revision_history', 'revision_extra_headers', 'directory_entry'])
