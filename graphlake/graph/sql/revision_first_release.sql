-- uses: release_final_targets
WITH RECURSIVE shipped AS (
    SELECT id AS release_id, final_target AS id FROM release_final_targets
    WHERE final_type = 'revision'
    UNION
    SELECT release_id, parent_id FROM shipped JOIN revision_history USING (id)
), firsts AS (
    SELECT shipped.id, release_id, lower(hex(name)) AS release_name, date AS released_at
    FROM shipped JOIN releases ON releases.id = release_id
    WHERE epoch_us(date) > 0
    QUALIFY row_number() OVER (PARTITION BY shipped.id ORDER BY date, release_id) = 1
)
FROM (SELECT DISTINCT id FROM revisions) LEFT JOIN firsts USING (id)
