-- uses: kept_messages
SELECT body ->> 'id' AS id, unnest(parents) AS parent_id,
    generate_subscripts(parents, 1)::INT - 1 AS parent_rank
FROM kept_messages
