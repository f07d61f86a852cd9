-- uses: kept_messages
SELECT snapshot_id, lower(hex(from_base64(branch ->> 'name'))) AS name,
    branch ->> 'target' AS target, branch ->> 'target_type' AS target_type
FROM (
    SELECT body ->> 'id' AS snapshot_id,
        unnest(IF(len(real_branches) = 0, [NULL], real_branches)) AS branch
    FROM kept_messages
    WHERE topic = 'snapshot'
)
