WITH lists AS (
    SELECT raw_artist, string_split({{normalized_credit}}, '&') AS names
    FROM (SELECT DISTINCT raw_artist FROM chart_entries WHERE raw_artist IS NOT NULL)
), pieces AS (
    SELECT raw_artist, trim(unnest(names), ' ') AS artist, generate_subscripts(names, 1) AS place
    FROM lists
)
SELECT raw_artist,
       (row_number() OVER (PARTITION BY raw_artist ORDER BY min(place)))::INT AS position,
       artist
FROM pieces
WHERE artist <> ''
GROUP BY raw_artist, artist
