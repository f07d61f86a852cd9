-- uses: tree_files
SELECT target AS sha1_git, id AS revision_id, committer_date AS first_date
FROM (SELECT id, directory, committer_date FROM revisions) JOIN tree_files ON root = directory
WHERE epoch_us(committer_date) > 0
QUALIFY row_number() OVER (PARTITION BY target ORDER BY committer_date, id) = 1
