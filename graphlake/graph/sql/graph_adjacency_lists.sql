-- uses: nodes, links
WITH numbers AS (
    SELECT node_id, row_number() OVER (ORDER BY node_id) - 1 AS number FROM nodes
), arcs AS (
    SELECT DISTINCT sources.number AS src_no, targets.number AS dst_no
    FROM links
    JOIN numbers AS sources ON sources.node_id = src
    JOIN numbers AS targets ON targets.node_id = dst
)
SELECT *, row_number() OVER (ORDER BY src_no, dst_no) - 1 AS forward_position,
    row_number() OVER (ORDER BY dst_no, src_no) - 1 AS backward_position
FROM arcs
