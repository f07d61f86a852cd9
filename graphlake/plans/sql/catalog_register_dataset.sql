WITH described(table_name, position) AS (
    SELECT 'visit_statuses', row_number() OVER (), * FROM (DESCRIBE visit_statuses)
    UNION ALL SELECT 'snapshot_branches', row_number() OVER (), * FROM (DESCRIBE snapshot_branches)
    UNION ALL SELECT 'releases', row_number() OVER (), * FROM (DESCRIBE releases)
    UNION ALL SELECT 'revisions', row_number() OVER (), * FROM (DESCRIBE revisions)
    UNION ALL SELECT 'revision_history', row_number() OVER (), * FROM (DESCRIBE revision_history)
    UNION ALL SELECT 'directory_entries', row_number() OVER (), * FROM (DESCRIBE directory_entries)
    UNION ALL SELECT 'file_contents', row_number() OVER (), * FROM (DESCRIBE file_contents)
), counted AS (
    SELECT 'visit_statuses' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) FROM visit_statuses
    UNION ALL BY NAME SELECT 'snapshot_branches' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) FROM snapshot_branches
    UNION ALL BY NAME SELECT 'releases' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) FROM releases
    UNION ALL BY NAME SELECT 'revisions' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) FROM revisions
    UNION ALL BY NAME SELECT 'revision_history' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) FROM revision_history
    UNION ALL BY NAME SELECT 'directory_entries' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) FROM directory_entries
    UNION ALL BY NAME SELECT 'file_contents' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) FROM file_contents
), filled AS (
    UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, row_count))
    INTO NAME column_name VALUE filled_count
)
SELECT table_name, column_name, position::INT AS position,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'BLOB' THEN 'binary' WHEN 'INTEGER' THEN 'int'
        ELSE lower(split(column_type, ' ')[1])
    END AS data_type,
    row_count, filled_count
FROM described JOIN filled USING (table_name, column_name)
