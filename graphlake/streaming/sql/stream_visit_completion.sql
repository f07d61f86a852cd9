-- uses: screened_messages, status_messages
WITH starts AS (
    SELECT body ->> 'origin' AS origin, (body ->> 'visit')::BIGINT AS visit,
        min((body ->> 'date')::TIMESTAMPTZ) AS started_at
    FROM screened_messages
    WHERE topic = 'origin_visit'
    GROUP BY ALL
), endings AS (
    SELECT DISTINCT ON (origin, visit) origin, visit, date AS ended_at, status AS outcome
    FROM status_messages
    WHERE status IN ('full', 'partial', 'failed', 'not_found')
    ORDER BY date, status
)
SELECT * FROM starts LEFT JOIN endings USING (origin, visit)
