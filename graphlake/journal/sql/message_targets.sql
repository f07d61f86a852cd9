-- uses: screened_messages, target_kinds
WITH named AS (
    SELECT topic, partition_id, log_offset, owner, unnest(
        [['branch', b ->> 'target_type', b ->> 'target'] FOR b IN branches]
        || [['entry', e ->> 'type', e ->> 'target'] FOR e IN entries]
        || [['entry', 'rev', parent] FOR parent IN parents]
        || CASE topic
            WHEN 'origin_visit_status' THEN [['branch', 'snapshot', body ->> 'snapshot']]
            WHEN 'release' THEN [['branch', body ->> 'target_type', body ->> 'target']]
            WHEN 'revision' THEN [['entry', 'dir', body ->> 'directory']]
            ELSE [] END
    ) AS target
    FROM screened_messages
    WHERE fault IS NULL
)
SELECT topic, partition_id, log_offset, owner, 'arc:1:' || kind || ':' || target[3] AS node_id
FROM named JOIN target_kinds ON used_by = target[1] AND type_name = target[2]
WHERE target[3] IS NOT NULL
