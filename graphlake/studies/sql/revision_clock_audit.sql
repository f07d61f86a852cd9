WITH dates AS (
    SELECT id, unnest([epoch_us(date), epoch_us(committer_date)]) AS micros FROM revisions
)
SELECT id, 'no_date' AS flaw FROM dates WHERE micros IS NULL
UNION SELECT id, 'epoch' FROM dates WHERE micros = 0
UNION SELECT id, 'before_1970' FROM dates WHERE micros < 0
UNION SELECT id, 'future' FROM dates WHERE micros >= epoch_us(TIMESTAMP '2025-01-01')
UNION SELECT id, 'committed_before_authored' FROM revisions WHERE committer_date < date
UNION SELECT child.id, 'before_parent'
    FROM revisions AS child JOIN revision_history USING (id)
    JOIN revisions AS parent ON parent.id = parent_id
    WHERE child.committer_date < parent.committer_date
