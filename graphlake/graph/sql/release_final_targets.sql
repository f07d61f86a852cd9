WITH RECURSIVE tags AS (
    SELECT DISTINCT id, target, target_type FROM releases
), walks AS (
    SELECT *, [id] AS seen FROM tags
    UNION ALL
    SELECT walks.id, tags.target, tags.target_type, seen || [tags.id]
    FROM walks JOIN tags ON walks.target_type = 'release' AND tags.id = walks.target
    WHERE NOT list_contains(seen, tags.id)
), ends AS (
    SELECT *, CASE
        WHEN target IS NULL THEN 'no_target'
        WHEN target_type <> 'release' THEN 'resolved'
        WHEN list_contains(seen, target) THEN 'cycle'
        ELSE 'dangling' END AS outcome
    FROM walks
    QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY id)
)
SELECT DISTINCT ends.id, outcome,
    IF(outcome = 'resolved', target, NULL) AS final_target,
    IF(outcome = 'resolved', target_type, NULL) AS final_type,
    IF(outcome = 'resolved', len(seen)::INT, NULL) AS hops,
    IF(target_type = 'directory', target, directory) AS root_directory
FROM ends LEFT JOIN revisions ON target_type = 'revision' AND revisions.id = target
