-- uses: message_fields, well_formed_messages
SELECT topic AS object_type,
    topic IN ('origin', 'origin_visit_status', 'snapshot', 'release', 'revision') AS covered,
    IF(covered, count(msg_key), NULL) AS row_count
FROM (SELECT DISTINCT topic FROM message_fields)
LEFT JOIN (SELECT DISTINCT topic, partition_id, msg_key FROM well_formed_messages) USING (topic)
GROUP BY topic
