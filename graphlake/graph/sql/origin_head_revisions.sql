-- uses: full_visits, branch_ends
SELECT DISTINCT origin, latest.date AS visited_at, snapshot, lower(hex(end_name)) AS head_name,
    end_target AS head_target, end_type AS head_type, committer_date AS committed_at
FROM (FROM full_visits QUALIFY place = max(place) OVER (PARTITION BY origin)) AS latest
LEFT JOIN branch_ends ON snapshot_id = snapshot AND name = 'HEAD'::BLOB
LEFT JOIN revisions ON id = IF(end_type = 'revision', end_target, NULL)
