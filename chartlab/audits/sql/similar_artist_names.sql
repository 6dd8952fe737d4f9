-- DuckDB's levenshtein counts bytes, so the edits are spelled out on characters instead.
WITH names AS (
    SELECT artist_id, lower(name) AS text FROM artists WHERE length(lower(name)) >= 5
), shortened AS (
    SELECT artist_id, text, place, left(text, place - 1) || substr(text, place + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(text))) AS place FROM names)
), matches(one, other, distance) AS (
    SELECT a.artist_id, b.artist_id, (a.text <> b.text)::INT
    FROM shortened AS a JOIN shortened AS b USING (place, rest)
    WHERE a.artist_id < b.artist_id
    UNION
    SELECT least(a.artist_id, b.artist_id), greatest(a.artist_id, b.artist_id), 1
    FROM shortened AS a JOIN names AS b ON a.rest = b.text
)
SELECT one AS artist_id_a, other AS artist_id_b, a.name AS name_a, b.name AS name_b, distance
FROM matches JOIN artists AS a ON a.artist_id = one JOIN artists AS b ON b.artist_id = other
