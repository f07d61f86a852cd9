-- uses: origin_head_revisions, fork_families
WITH RECURSIVE members AS MATERIALIZED (
    SELECT origin, head_target,
        first(origin) OVER (PARTITION BY family ORDER BY since, origin) AS upstream
    FROM origin_head_revisions
    JOIN fork_families USING (origin)
    JOIN (SELECT origin, min(date) AS since FROM visit_statuses GROUP BY origin) USING (origin)
    WHERE head_type = 'revision'
), ancestors AS (
    SELECT origin, head_target AS id FROM members
    UNION
    SELECT origin, parent_id FROM ancestors JOIN revision_history USING (id)
), histories AS (
    SELECT origin, list(id) AS ids FROM ancestors GROUP BY origin
), sized AS (
    SELECT members.origin, upstream, len(own.ids) AS own_size, len(theirs.ids) AS their_size,
        len(list_intersect(own.ids, theirs.ids)) AS shared
    FROM members
    JOIN histories AS own ON own.origin = members.origin
    JOIN histories AS theirs ON theirs.origin = upstream
    WHERE members.origin <> upstream
)
SELECT origin, upstream, own_size - shared AS ahead, their_size - shared AS behind, shared
FROM sized
