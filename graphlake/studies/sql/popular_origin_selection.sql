WITH ranked AS (
    SELECT lang, site, url, max(score) AS score,
        row_number() OVER (PARTITION BY lang, site ORDER BY max(score) DESC, url) AS place
    FROM origin_rankings
    WHERE lang IS NOT NULL AND score IS NOT NULL
    GROUP BY lang, site, url
), picked AS (
    SELECT DISTINCT ON (lang, url) * FROM ranked
    WHERE place <= 50 AND (site IN ('registry', 'distro') OR site = 'lab' AND score >= 2)
    ORDER BY list_position(['lab', 'registry', 'distro'], site)
), filled AS (
    SELECT * FROM ranked ANTI JOIN picked USING (lang, url)
    WHERE site = 'hub'
    QUALIFY row_number() OVER (PARTITION BY lang ORDER BY place)
        <= 200 - (SELECT count(*) FROM picked WHERE picked.lang = ranked.lang)
)
SELECT lang, url, site, score
FROM (FROM picked UNION ALL FROM filled)
WHERE url IN (SELECT origin FROM visit_statuses)
