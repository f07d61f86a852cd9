-- uses: origin_head_revisions, release_final_targets
SELECT origin, CASE head_type
    WHEN 'directory' THEN head_target
    WHEN 'revision' THEN (SELECT any_value(directory) FROM revisions WHERE id = head_target)
    WHEN 'release' THEN (SELECT root_directory FROM release_final_targets WHERE id = head_target)
END AS root
FROM origin_head_revisions
