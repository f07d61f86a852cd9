-- Every entry name, release name and release message as text, with ? for each damaged sequence.
WITH patterns AS (
    SELECT '[89AB].' AS tail,
        '(?:E0[AB].|ED[89].|E[1-9A-CEF]' || tail || ')' AS three_start,
        '(?:F0[9AB].|F48.|F[1-3]' || tail || ')' AS four_start,
        concat_ws('|', '(?:[0-7].)+', '(?:C[2-9A-F]|D.)' || tail, three_start || tail,
            four_start || tail || tail) AS whole,
        concat_ws('|', whole, three_start, four_start || '(?:' || tail || ')?', '..') AS any_piece
), texts(bytes) AS (
    SELECT name FROM directory_entries
    UNION SELECT name FROM releases
    UNION SELECT message FROM releases WHERE message IS NOT NULL
)
SELECT bytes, coalesce(try(decode(bytes)), array_to_string([
    IF(regexp_full_match(piece, whole), try(decode(unhex(piece))), '?')
    FOR piece IN regexp_extract_all(hex(bytes), any_piece)
], '')) AS text
FROM texts, patterns
