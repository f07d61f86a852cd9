-- uses: message_targets
SELECT owner[7:9] AS src_kind, node_id[7:9] AS dst_kind,
    count(DISTINCT (owner, node_id)) AS pair_count, count(DISTINCT owner) AS source_count
FROM message_targets
GROUP BY ALL
