-- uses: owned_rows, links
SELECT src AS node_id FROM owned_rows UNION SELECT dst FROM links
